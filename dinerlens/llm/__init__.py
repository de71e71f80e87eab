"""Text-corpus operators: filtering, deduplication, scanning, scoring and packing of documents.

``documents`` rows hold ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``pages`` rows hold
``page_id``, ``url`` and ``html``. The modules are the operators; ``queries`` applies them to whole tables.
"""
