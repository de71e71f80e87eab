"""Benchmark decontamination by question templates.

Texts are brought into a canonical form: punctuation goes, numbers become ``<num>``, units behind a number ``<unit>``
and capitalised words inside a sentence ``<name>``; all else is lower-cased. Windows of canonical words are hashed and
joined with those of the benchmark, which finds a question even where its numbers and names were changed. A capitalised
word that starts a sentence may be a name or not, so windows with one have a second form with ``<name>`` there. The words
behind the placeholders (slots) must then map consistently: an item's value always to the same value in the document.
Two values of an item may have become equal there. Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerlens.llm.text import words
from dinerlens.sources.warehouse import materialize

#: Words in a window; windows that an occurrence needs; literal words that a window needs.
WINDOW, LEAST_WINDOWS, LEAST_LITERALS = 8, 6, 4
#: Benchmark windows in one broadcast: some 100 bytes each.
BLOCK = 100_000
#: Words of a document that are worked on at once.
STRETCH = 256
UNITS = ("km|m|cm|mm|miles?|feet|ft|inch(?:es)?|kg|g|mg|lbs?|pounds?|tons?|l|ml|litres?|liters?|s|sec|seconds?|min|"
         "minutes?|h|hours?|days?|weeks?|months?|years?|percent|dollars?|euros?|cents?|degrees?")
_PUNCTUATION = ".,;:!?\"'()[]{}*"
_NAME = "\u0001"
WINDOWS = "array<struct<at:int,size:int,named:boolean,hash:bigint>>"
_LEFT, _RIGHT = r"(?<![^\x20\x09-\x0D])", r"(?![^\x20\x09-\x0D])"


def template_words(texts: DataFrame, key: str) -> DataFrame:
    """``key``, the ``originals`` and the equally long ``canon`` of each text; null texts have no words."""
    named = F.regexp_replace("text", r"(?<=[\p{Ll},;] )(?=\p{Lu})", _NAME)
    plain = F.translate(named, _PUNCTUATION, "")
    canon = F.regexp_replace(F.lower("plain"), rf"{_LEFT}{_NAME}[^\x20\x09-\x0D]+", "<name>")
    canon = F.regexp_replace(canon, rf"{_LEFT}[$€£+-]?\d[^\x20\x09-\x0D]*", "<num>")
    canon = F.regexp_replace(canon, rf"(?<=<num> )(?:{UNITS}){_RIGHT}", "<unit>")
    return texts.select(key, plain.alias("plain")).select(key, "plain", canon.alias("canon")).select(
        key, words(F.col("plain")).alias("originals"), words(F.col("canon")).alias("canon"))


def in_stretches(texts: DataFrame) -> DataFrame:
    """Rows of at most ``STRETCH`` words and those behind them that their last windows need, from word ``start`` on.

    Every window found takes the words of its row along, so rows as long as the document would need memory by the square
    of its length.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("canon") - 1, F.lit(0)), F.lit(STRETCH))
    part = lambda column, start: F.slice(column, start + 1, STRETCH + WINDOW - 1).alias(column)
    return texts.withColumn("stretch", F.explode_outer(F.transform(starts, lambda s: F.struct(
        s.alias("start"), part("originals", s), part("canon", s))))).select(
        *[c for c in texts.columns if c not in ("originals", "canon")], "stretch.*")


def _with_names(originals: Column, canon: Column) -> Column:
    """``canon`` with ``<name>`` for every capitalised word, also where it starts a sentence."""
    first = lambda o: F.substring(o, 1, 1)
    return F.zip_with(originals, canon, lambda o, c: F.when(
        ~c.startswith("<") & (first(o) != F.lower(first(o))), F.lit("<name>")).otherwise(c))


def with_hashes(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """``texts`` with the hashes of all windows of each size: ``plain_8`` and ``other_8`` for eight words.

    In the ``other`` form, capitalised words at the start of a sentence count as names; it is null where there are none.
    Words are hashed once. Hashes of two, four and eight words are made from those of half the length, and those of other
    sizes from these.
    """
    texts = texts.withColumn("named", _with_names(F.col("originals"), F.col("canon")))
    forms = {"plain": F.col("canon"), "other": F.when(F.col("named") != F.col("canon"), F.col("named"))}
    texts = texts.withColumns({f"{f}_1": F.transform(x, lambda w: F.xxhash64(w)) for f, x in forms.items()})
    length = 1
    while 2 * length <= max(sizes):
        texts = texts.withColumns({f"{f}_{2 * length}": _joined(f, [length, length]) for f in forms})
        length *= 2
    for size in sizes:
        if size & (size - 1):
            parts = [1 << k for k in reversed(range(size.bit_length())) if size >> k & 1]
            texts = texts.withColumns({f"{f}_{size}": _joined(f, parts) for f in forms})
    return texts.drop("named")


def with_windows(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """``texts`` with ``windows``: structs of ``at``, ``size``, ``named`` and ``hash`` for all windows of each size.

    Windows with a capitalised word at the start of a sentence come twice: ``named`` is true where it counts as a name.
    """
    def structs(size: int) -> Column:
        def window(form: str) -> Column:
            return F.transform(f"{form}_{size}", lambda h, i: F.struct(
                i.alias("at"), F.lit(size).alias("size"), F.lit(form == "other").alias("named"), h.alias("hash")))

        other = F.filter(window("other"), lambda w: w["hash"] != F.get(f"plain_{size}", w["at"]))
        return F.concat(window("plain"), F.coalesce(other, F.array().cast(WINDOWS)))

    return with_hashes(texts, sizes).withColumn("windows", F.concat(*[structs(size) for size in sizes])).select(
        *texts.columns, "windows")


def _joined(form: str, parts: list[int]) -> Column:
    """Hashes of windows made of neighbouring ones with the lengths ``parts``."""
    first, size = F.col(f"{form}_{parts[0]}"), sum(parts)
    offsets = [sum(parts[:k]) for k in range(1, len(parts))]
    starts = F.slice(first, 1, F.greatest(F.size(f"{form}_1") - (size - 1), F.lit(0)))
    return F.transform(starts, lambda h, i: F.xxhash64(h, *[
        F.get(f"{form}_{n}", i + at) for n, at in zip(parts[1:], offsets, strict=True)]))


def _window(originals: Column, canon: Column, w: Column) -> Column:
    """The words of one window: ``o`` as written and ``c`` in the window's form."""
    o, c = (F.slice(x, w["at"] + 1, w["size"]) for x in (originals, canon))
    return F.arrays_zip(o.alias("o"), F.when(w["named"], _with_names(o, c)).otherwise(c).alias("c"))


def _slots(originals: Column, canon: Column, w: Column) -> Column:
    """The values behind the placeholders of one window."""
    return F.transform(F.filter(_window(originals, canon, w), lambda x: x["c"].isin("<num>", "<unit>", "<name>")),
                       lambda x: F.translate(x["o"], _NAME, ""))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item or a good part of it.

    One row per ``doc_id`` and ``item_id``: ``matched_windows`` and ``item_windows`` of the best occurrence, and
    ``changed_slots``, the values that differ there. An occurrence is a run of windows at the same distance in both texts;
    it counts when its slots are consistent and it has six windows (thirteen words) or all but one of a shorter item's,
    as the text around an occurrence can turn its first word into a name. Items
    shorter than a window are matched whole; windows with under four literal words are left out unless the item has no
    other. Null and empty texts on either side match nothing; repeated rows count as one document; other columns are
    ignored.
    """
    items = template_words(benchmark.where("item_id is not null").dropDuplicates(["item_id", "text"]), "item_id")
    items, _ = materialize(items.where(F.size("canon") > 0), "benchmark-templates")
    items = items.withColumn("size", F.least(F.size("canon"), F.lit(WINDOW)))
    sizes = sorted(r[0] for r in items.select("size").distinct().collect())  # at most WINDOW values
    if not sizes:
        sizes = [WINDOW]
    literals = lambda w: F.size(F.filter(_window(F.col("originals"), F.col("canon"), w), lambda x: ~x["c"].startswith("<")))
    own = with_windows(items, sizes).withColumn("windows", F.filter("windows", lambda w: w["size"] == F.col("size")))
    good = own.withColumn("good", F.filter("windows", lambda w: literals(w) >= F.least(F.lit(LEAST_LITERALS), F.col("size"))))
    found = good.select("item_id", "originals", "canon", F.explode(
        F.when(F.size("good") > 0, F.col("good")).otherwise(F.col("windows"))).alias("w")).select(
        F.col("w.hash").alias("hash"), "item_id", F.col("w.at").alias("item_at"),
        (literals(F.col("w")) == 0).alias("bare"), _slots(F.col("originals"), F.col("canon"), F.col("w")).alias("item_slots"))
    found, n_windows = materialize(found, "benchmark-windows")
    totals = found.groupBy("item_id").agg(
        F.count_distinct("item_at").alias("item_windows"), F.min("bare").alias("bare"))

    # Outer explodes, as the filters that Spark infers for inner ones would evaluate the words once more.
    forms = F.array(*[F.struct(F.lit(size).alias("size"), F.lit(form == "other").alias("named"), F.col(f"{form}_{size}").alias("hashes"))
                      for size in sizes for form in ("plain", "other")])
    own_words = ("doc_id", "start", "originals", "canon")
    exploded = with_hashes(in_stretches(template_words(docs, "doc_id")), sizes).select(
        *own_words, F.explode_outer(forms).alias("form")).select(
        *own_words, "form.size", "form.named", F.posexplode_outer("form.hashes").alias("at", "hash"))
    # The benchmark takes part in blocks of bounded size, so each broadcast is small however many items there are.
    blocks = max(1, -(-n_windows // BLOCK))
    hits = None
    for k in range(blocks):
        block = found.where(F.pmod("hash", F.lit(blocks)) == k) if blocks > 1 else found
        # Values are taken out before the items join, so a window that many items share doesn't repeat its words.
        shared = exploded.join(F.broadcast(block.select("hash")), "hash", "left_semi").select(
            "doc_id", "hash", (F.col("start") + F.col("at")).alias("at"),
            _slots(F.col("originals"), F.col("canon"), F.struct("at", "size", "named")).alias("doc_slots"))
        part = shared.join(F.broadcast(block), "hash").select(
            "doc_id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("shift"),
            F.arrays_zip(F.col("item_slots").alias("item"), F.col("doc_slots").alias("doc")).alias("slots"))
        hits = part if hits is None else hits.unionByName(part)

    windows = hits.groupBy("doc_id", "item_id", "shift", "item_at").agg(
        F.max_by("slots", F.size("slots")).alias("slots"))
    runs = windows.groupBy("doc_id", "item_id", "shift").agg(
        F.count(F.lit(1)).alias("matched_windows"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
    items_values = F.size(F.array_distinct(F.transform("slots", lambda s: F.lower(s["item"]))))
    pairs = F.size(F.array_distinct(F.transform("slots", lambda s: F.struct(F.lower(s["item"]), F.lower(s["doc"])))))
    leaks = runs.join(totals, "item_id").where(
        (pairs == items_values)
        & (F.col("matched_windows") >= F.least(F.lit(LEAST_WINDOWS),
                                               F.greatest(F.col("item_windows") - 1, F.lit(1)))))
    changed = F.size(F.filter("slots", lambda s: F.lower(s["item"]) != F.lower(s["doc"])))
    # Placeholders alone would match any numbers or names, so such items count only where their values are the same.
    return leaks.withColumn("changed_slots", changed).where(~F.col("bare") | (F.col("changed_slots") == 0)).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("matched_windows", (-F.col("changed_slots")).alias("unchanged"))).alias("best"), F.first("item_windows").alias("item_windows")
    ).select("doc_id", "item_id", F.col("best.matched_windows").alias("matched_windows"), "item_windows",
             (-F.col("best.unchanged")).alias("changed_slots"))
