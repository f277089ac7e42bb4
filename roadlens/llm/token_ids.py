"""Token ids of whole texts from a public tokenizer file, as the tokenizers library gives them.

A text is cut where no token can reach across, and each distinct fragment is
encoded once per Python worker: words repeat so often that looking them up is
several times as fast as encoding every text anew.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from roadlens.llm import words

#: Fragments that one Python worker remembers before it starts afresh, with some 60 bytes for each.
REMEMBERED = 1 << 19

#: Longer fragments are encoded anew each time.
LONGEST_REMEMBERED = 200


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(1)
def byte_alphabet() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


class KnownFragments:
    """Ids of fragments already seen, found by the fragment's 64-bit hash.

    Each hash has two places.  A fragment whose places are taken pushes out
    the one in its second place, which is then encoded again when it returns.
    """

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        self.hash = np.zeros(4 * REMEMBERED, np.uint64)
        self.entry = np.zeros(4 * REMEMBERED, np.int32)
        self.start = np.zeros(1, np.int64)  # entry i has the ids from start[i] to start[i + 1]
        self.ids = np.zeros(0, np.uint32)

    def places(self, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = np.uint64(len(self.hash) - 1)
        return (value & mask).astype(np.int64), ((value >> np.uint64(32)) & mask).astype(np.int64)

    def find(self, value: np.ndarray) -> np.ndarray:
        """The entry of each hash, or -1."""
        one, two = self.places(value)
        return np.where(self.hash[one] == value, self.entry[one], np.where(self.hash[two] == value, self.entry[two], -1))

    def add(self, value: np.ndarray, ids: list[list[int]], lasting: np.ndarray) -> np.ndarray:
        """Put in new fragments and return their entries; only ``lasting`` ones will be found again."""
        entries = len(self.start) - 1 + np.arange(len(ids))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.start = np.concatenate([self.start, self.start[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum()))])
        one, two = self.places(value[lasting])
        place = np.where(self.hash[one] == 0, one, two)
        self.entry[place] = entries[lasting]
        self.hash[place] = value[lasting]
        # Of several fragments dealt to one place the last stays, in both arrays alike.
        return entries


class WordEncoder:
    """Encodes with a vocabulary of lower-case words whose white space is dropped.

    Fragments are parted by ASCII white space, and between letters and ASCII
    punctuation: the tokenizer's own pattern always parts them there.  An
    apostrophe stays with the letters after it, for endings such as 's.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.known = KnownFragments()
        self.letter = np.zeros(256, bool)
        self.letter[97:123] = True
        self.mark = np.zeros(256, bool)
        self.mark[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
        self.mark_before = self.mark.copy()
        self.mark_before[ord("'")] = False

    def _encode(self, fragment: bytes) -> list[int]:
        text = fragment.decode()
        if text.isalpha() and max(text) < "ɐ" and "İ" not in text:
            in_bytes = text.lower().encode().decode("latin-1").translate(byte_alphabet())
            return [t.id for t in self.model.tokenize(in_bytes)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def fragments(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, words.Words]:
        """The bytes to encode, and the fragments in them."""
        inside = words.NOT_SPACE[data]
        if b"<|" in data.tobytes():  # there may be special tokens, whose case and marks count
            return data, words.split(data, offsets, inside)
        data = words.LOWER[data]
        # The two bytes of a letter from U+00C0 to U+00FF, but for the signs of multiplication and division.
        latin = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        first = self.letter[data]
        last = first.copy()
        last[1:] |= latin
        first[:-1] |= latin
        cuts = np.zeros(len(data), bool)
        cuts[1:] = last[:-1] & self.mark[data[1:]] | self.mark_before[data[:-1]] & first[1:]
        return data, words.split(data, offsets, inside, cuts)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and where each text's ids start (one more entry than texts)."""
        data, found = self.fragments(data, offsets)
        long = found.end - found.start > LONGEST_REMEMBERED
        found.hash[long] = found.start[long]
        if len(self.known.start) > REMEMBERED:
            self.known.clear()
        entry = self.known.find(found.hash)
        entry[long] = -1
        new = np.flatnonzero(entry < 0)
        if len(new):
            value, one, which = np.unique(found.hash[new], return_index=True, return_inverse=True)
            text, one = data.tobytes(), new[one]
            ids = [self._encode(text[a:b]) for a, b in zip(found.start[one].tolist(), found.end[one].tolist())]
            entry[new] = self.known.add(value, ids, ~long[one])[which]
        start = self.known.start[entry]
        size = self.known.start[entry + 1] - start
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.known.ids[np.repeat(start - ends[:-1], size) + np.arange(ends[-1])]
        return ids, ends[found.before]


@lru_cache(2)
def encoder(kind: type, tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task with what it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return kind(tokenizer_json)


def batch_encoder(tokenizer_path: str, end_id: int | None = None, kind: type = WordEncoder, packed: bool = True,
                  name: str = "ids") -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that puts ids, named ``name``, in place of the text in the last column of Arrow batches.

    ``end_id`` is put after each text's ids.  Packed ids are one binary of
    unsigned 32-bit little-endian numbers; others are an array.  A null text
    is an empty one.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = encoder(kind, tokenizer_json)
        for batch in batches:
            *columns, texts = batch.columns
            for first, data, offsets in words.blocks(texts):
                ids, starts = find.encode(data, offsets)
                if end_id is not None:
                    ids = np.insert(ids, starts[1:], np.uint32(end_id))
                    starts = starts + np.arange(len(starts))
                if packed:
                    made = pa.Array.from_buffers(pa.binary(), len(starts) - 1, [
                        None, pa.py_buffer((starts * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids))])
                else:
                    made = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.view(np.int32)))
                rows = [c.slice(first, len(starts) - 1) for c in columns]
                yield pa.RecordBatch.from_arrays([*rows, made], names=[*batch.schema.names[:-1], name])

    return run


def encode(df: DataFrame, text: str, keep: list[str | Column], tokenizer_path: str, end_id: int | None = None,
           kind: type = WordEncoder, packed: bool = True, name: str = "ids") -> DataFrame:
    """The columns ``keep`` and the ids of ``text`` as :func:`batch_encoder` makes them; other columns don't matter."""
    made = StructField(name, BinaryType() if packed else ArrayType(IntegerType(), False))
    return df.select(*keep, F.col(text).alias("_text")).mapInArrow(
        batch_encoder(tokenizer_path, end_id, kind, packed, name), StructType([*df.select(*keep).schema.fields, made]))
