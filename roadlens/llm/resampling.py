"""Draw the documents that look most like a target, by importance resampling.

A tokenizers pre-tokeniser, which needs no training, parts each lower-cased
text into words with their offsets.  Every run of words, from the first one's
start to the last one's end, is a feature and falls into a bucket by checksum.
A bucket's gain is the logarithm of how much more often the target has it; a
document's weight is the mean gain of its features.  Gumbel noise, fixed by the
document's id, turns the highest scores into a weighted draw without
replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from tokenizers import Regex, pre_tokenizers

from roadlens.llm import places, tables

#: Words are made of ASCII letters and digits and all characters outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Features whose buckets a task remembers before it starts afresh.
REMEMBERED = 1 << 18


class Buckets(dict):
    """The bucket of each feature seen so far."""

    def __init__(self, n: int):
        super().__init__()
        self.n = n

    def __missing__(self, feature: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = bucket = crc32(feature.encode()) % self.n
        return bucket


def feature_buckets(df: DataFrame, keep: list[str | Column], text: str = "text", longest: int = 1,
                    buckets: int = 10_000) -> DataFrame:
    """The columns ``keep``, ``n_words`` and ``buckets``, one for each run of 1 to ``longest`` words; null texts have none."""
    schema = df.select(*keep, F.lit(0).cast("long").alias("n_words"), F.array(F.lit(0)).alias("buckets")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pre_tokenizers.Split(Regex(WORD), "removed", invert=True).pre_tokenize_str
        known = Buckets(buckets)
        for batch in batches:
            *columns, texts = batch.columns
            n_words, found, ends = [], [], [0]
            for value in pc.ascii_lower(texts):
                lowered = value.as_py() or ""
                if longest > 1:  # one space between words, whatever stood there
                    lowered = " ".join(word for word, _ in words(lowered))
                offsets = [span for _, span in words(lowered)]
                mine = [known[lowered[start:end]] for n in range(longest)
                        for (start, _), (_, end) in zip(offsets, offsets[n:])]
                n_words.append(len(offsets))
                found.append(np.array(mine, np.int32))
                ends.append(ends[-1] + len(mine))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found or [np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_words, pa.int64()), lists], names=schema.names)

    return df.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)


def histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; each task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counts = features.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(buckets, np.int64)
    found[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return found


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of its share in the target over that in the source, rounded down.

    Each bucket counts once more than it was seen, so none has a share of 0.
    """
    n_source, n_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * n_source / ((s + 1.0) * n_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def add_weights(features: DataFrame, gain: np.ndarray) -> DataFrame:
    """Put ``n_features`` and ``weight``, their mean gain rounded down, in place of ``buckets``; without features it is 0."""
    schema = features.drop("buckets").withColumns({"n_features": F.lit(0).cast("long"), "weight": F.lit(0).cast("long")}).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, lists = batch.columns
            total = np.concatenate([[0], np.cumsum(gain[lists.flatten().to_numpy()])])
            n = pc.list_value_length(lists).to_numpy().astype(np.int64)
            ends = np.cumsum(n)
            weight = (total[ends] - total[ends - n]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n), pa.array(weight)], names=schema.names)

    return features.select(*[c for c in features.columns if c != "buckets"], "buckets").mapInArrow(run, schema)


def resample(df: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: str = "2024", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` or more that resemble the texts of ``target``.

    Returns for every row its id, ``n_features``, ``weight``, ``score`` and
    ``rank``: 1, 2, 3... for drawn documents by falling score, ties to the
    smaller id, else null.  A document without an id has no score and is never
    drawn.  Rows that repeat an id share their noise and are ranked one after
    the other.  Other columns play no part.
    """
    features = tables.keep(feature_buckets(df, [F.col(doc_id).alias("_id")], text, longest, buckets), "features")
    gain = gains(histogram(features, buckets), histogram(feature_buckets(target, [], text, longest, buckets), buckets))
    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(seed + ":"), F.col("_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn_by.cast("double") + 0.5) / 4294967296.0)))
    scored = add_weights(features, gain).withColumn("score", F.col("weight") + noise)
    scored = scored.withColumn("_eligible", (F.col("n_words") >= least_words) & F.col("_id").isNotNull())
    rows = places.in_order(scored, F.desc("_eligible"), F.desc("score"), F.col("_id"))
    drawn = rows.where("_eligible").count() * percent // 100
    ranked = places.total_before(rows, F.lit(1).cast("long"), "_before")
    return ranked.select(F.col("_id").alias(doc_id), "n_features", "weight", "score",
                         F.when(F.col("_before") < drawn, F.col("_before") + 1).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark texts and draw a tenth."""
    return resample(tables.read(spark, data_dir, "documents"), tables.read(spark, data_dir, "benchmark"))
