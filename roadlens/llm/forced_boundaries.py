"""Byte-level BPE by forced boundaries.

A pair of bytes that occurs inside no token of the vocabulary can't be merged
over, so a text may be cut between such bytes; the fragments are encoded
independently and their ids put together again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadlens.llm import tables, token_ids, words


@lru_cache(2)
def token_bytes(tokenizer_json: str) -> list[bytes]:
    """The bytes that each token id stands for."""
    settings = json.loads(tokenizer_json)
    byte_of = {character: byte for byte, character in token_ids.byte_alphabet().items()}
    found = {i: token.translate(byte_of).encode("latin-1") for token, i in settings["model"]["vocab"].items()}
    found |= {token["id"]: token["content"].encode() for token in settings["added_tokens"]}
    return [found.get(i, b"") for i in range(max(found) + 1)]


def joined_pairs(tokens: list[bytes]) -> np.ndarray:
    """``[a, b]`` says whether byte b follows byte a inside any token."""
    pairs = np.zeros((256, 256), bool)
    together = np.frombuffer(b"".join(tokens), np.uint8)
    inside = np.ones(len(together), bool)
    starts = np.cumsum([len(t) for t in tokens[:-1]])
    inside[starts[starts < len(together)]] = False
    pairs[together[:-1][inside[1:]], together[1:][inside[1:]]] = True
    return pairs


class ByteEncoder(token_ids.WordEncoder):
    """Encodes with a byte-level vocabulary, cutting at every certain boundary.

    The tokenizer first parts a text by a pattern, which must part the
    fragments as it parts the text.  So no cut follows white space, whose runs
    the pattern reads as a whole, and none stands before an apostrophe unless
    an ASCII letter or digit precedes it, as ``'s`` is then an ending in both.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        cuts = ~joined_pairs(token_bytes(tokenizer_json))
        cuts[[0x20, *range(0x09, 0x0E), *range(0x1C, 0x20)]] = False
        cuts[:, 0x80:0xC0] = False  # inside a character
        alphanumeric = np.zeros(256, bool)
        alphanumeric[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
        cuts[~alphanumeric, ord("'")] = False
        self.cuts = cuts
        # The last byte but one of every white-space character outside ASCII.
        self.space = np.zeros(256, bool)
        self.space[[0xC2, 0x80, 0x81, 0x9A]] = True

    def _encode(self, fragment: bytes) -> list[int]:
        text = fragment.decode()
        letters = text.removeprefix(" ")
        if letters.isalpha() and max(letters) < "ɐ":
            return [t.id for t in self.model.tokenize(fragment.decode("latin-1").translate(token_ids.byte_alphabet()))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def fragments(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, words.Words]:
        cuts = np.zeros(len(data), bool)
        cuts[1:] = self.cuts[data[:-1], data[1:]]
        cuts[2:] &= ~((data[1:-1] >= 0x80) & self.space[data[:-2]])
        return data, words.split(data, offsets, np.ones(len(data), bool), cuts)


def encode(df: DataFrame, text: str, keep: list[str | Column], tokenizer_path: str) -> DataFrame:
    """The columns ``keep`` and an array ``ids`` with the token ids of ``text``; a null text has none."""
    return token_ids.encode(df, text, keep, tokenizer_path, kind=ByteEncoder, packed=False)


def decode(df: DataFrame, ids: str, keep: list[str | Column], tokenizer_path: str) -> DataFrame:
    """The columns ``keep`` and ``text``, what the array ``ids`` stands for, special tokens included.

    Null ids give an empty text.  Bytes that aren't UTF-8 become U+FFFD.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    schema = StructType([*df.select(*keep).schema.fields, StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = token_bytes(tokenizer_json).__getitem__
        for batch in batches:
            *columns, lists = batch.columns
            step = 256
            for first in range(0, batch.num_rows, step):
                part = lists.slice(first, step)
                made = [b"".join(map(of, x.values.to_numpy().tolist())).decode(errors="replace") if x.is_valid else ""
                        for x in part]
                rows = [c.slice(first, step) for c in columns]
                yield pa.RecordBatch.from_arrays([*rows, pa.array(made, pa.string())], names=schema.names)

    return df.select(*keep, F.col(ids).alias("_ids")).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: its number of tokens and digests of ids and text."""
    path = token_ids.tokenizer_file("byte_bpe_50k.json")
    documents = tables.read(spark, data_dir, "documents")
    found = encode(documents, "text", ["doc_id"], path)
    found = found.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"))
    back = decode(found, "ids", ["doc_id", "n_tokens", "ids_sha256"], path)
    return back.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
