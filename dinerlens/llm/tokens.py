"""Token ids of whole texts by the ``tokenizers`` library, encoding each distinct piece of text once per task.

Byte-pair encoding works on pieces that never cross the start of a run of white space or the end of a run of letters, so
a text's ids are those of its pieces in a row. Most pieces repeat, and only new ones reach the tokenizer.
"""

from __future__ import annotations

import os
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Texts to encode at a time.
ROWS = 1024
#: New pieces that are encoded as one text.
JOINED = 64
#: Bytes that start a piece, and bytes that may end a white-space character: no piece starts behind those.
_STARTS = np.isin(np.arange(256), list(b" \t\n\r"))
_SPACE_ENDS = np.isin(np.arange(256), [chr(c).encode()[-1] for c in range(0x3001) if chr(c).isspace()])
_LETTERS = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_MARKS = np.isin(np.arange(256), list(string.punctuation.encode()))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of tokenizer ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_json(path: str) -> str:
    """The tokenizer's definition, read where the job is submitted; tasks get its text, not its path."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def share_tokenizer(spark: SparkSession, path: str):
    """Broadcast a tokenizer's definition (a file of a few MB) to the tasks."""
    return spark.sparkContext.broadcast(tokenizer_json(path))


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit numbers.

    Special tokens' names inside a text are ordinary text. ``limit`` bounds the pieces kept in memory; piece 0 stands for
    the end of a text.
    """

    def __init__(self, definition: str, limit: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        special = {i: t for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.special = np.array(list(special), "<u4")
        #: A special token that takes nothing from the text around it, as id and name.
        self.border = next(((i, t.content) for i, t in special.items() if not (t.lstrip or t.rstrip or t.single_word)), None)
        self.limit = limit
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.edges = np.zeros(1, "<u4"), np.array([0, 1])

    def _encoded(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``pieces`` in a row, and how many each has.

        Many short pieces are encoded as one text with a special token behind each, which is faster than one by one.
        """
        if self.border and pieces:
            end, name = self.border
            self.tokenizer.encode_special_tokens = False
            joined = [name.join(pieces[i : i + JOINED]) + name for i in range(0, len(pieces), JOINED)]
            ids = np.concatenate([np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)])
            ends = np.flatnonzero(ids == end)
            # There are more if a piece holds a special token's name, which is ordinary text there.
            if len(ends) == len(pieces) == np.isin(ids, self.special).sum():
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        self.tokenizer.encode_special_tokens = True
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), "<u4", sizes.sum()), sizes

    def _numbers(self, pieces: list[str]) -> np.ndarray:
        """The place of each of the distinct ``pieces`` in the tables, after encoding the new ones."""
        if len(self.known) + len(pieces) > self.limit:
            self._forget()
        new = [piece for piece in pieces if piece not in self.known]
        ids, sizes = self._encoded(new)
        self.known.update(zip(new, range(len(self.edges) - 1, len(self.edges) - 1 + len(new)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.edges = np.concatenate([self.edges, self.edges[-1] + np.cumsum(sizes)])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def batch(self, texts: pa.Array, end: int) -> list[np.ndarray]:
        """The ids of each text followed by the id ``end``; null texts are empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not len(texts):
            return []
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        starts = np.zeros(len(raw) + 1, bool)
        starts[1:-1] = (_STARTS[raw[1:]] & ~_SPACE_ENDS[raw[:-1]]) | (_MARKS[raw[1:]] & _LETTERS[raw[:-1]])
        starts[bounds - bounds[0]] = True
        places = np.flatnonzero(starts)
        pieces = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places + bounds[0]), data).dictionary_encode()
        numbers = self._numbers(pieces.dictionary.to_pylist())[pieces.indices.to_numpy()]
        numbers = np.insert(numbers, np.searchsorted(places, bounds[1:] - bounds[0]), 0)
        sizes = self.edges[numbers + 1] - self.edges[numbers]
        after = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.edges[numbers] - after + sizes, sizes) + np.arange(after[-1])]
        ends = after[numbers == 0]
        ids[ends - 1] = end
        return np.split(ids, ends[:-1])
