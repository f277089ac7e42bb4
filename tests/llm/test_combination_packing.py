"""Packing by combinations of lengths, on token ids made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import combination_packing


def padding(lengths, window):
    return sum(window - n for n in lengths if n & (n - 1))


@pytest.mark.parametrize("shape", ["mixed", "short", "equal", "one"])
def test_every_token_lies_in_one_piece(spark, shape):
    draw = np.random.default_rng(1)
    lengths = {"mixed": draw.integers(0, 200, 700), "short": draw.integers(1, 6, 900),
               "equal": np.full(400, 40), "one": np.array([77])}[shape].tolist()
    made = [draw.integers(0, 2**32, n, dtype=np.uint32) for n in lengths]
    rows = [(i % 50, x.tobytes(), i, 5) for i, x in enumerate(made)] + [(None, None, -1, 5), (1, b"", -2, 5)]
    df = spark.createDataFrame(rows, "doc_id long, ids binary, number long, length int").repartition(4)
    found = combination_packing.pack(df, window=64, grain=2).toPandas()
    assert set(found.number) == {i for i, n in enumerate(lengths) if n}
    for number, part in found.sort_values("start").groupby("number"):
        assert b"".join(map(bytes, part.piece)) == made[number].tobytes()
        assert (part.start == part.length.cumsum() - part.length).all() and (part.doc_tokens == lengths[number]).all()
    found = found.sort_values(["sequence_id", "offset"])
    assert (found.offset == found.groupby("sequence_id").length.cumsum() - found.length).all()
    totals = found.groupby("sequence_id").length.sum()
    assert totals.max() <= 64 and padding(totals, 64) <= 0.05 * sum(lengths)


def test_most_documents_stay_whole(spark):
    draw = np.random.default_rng(2)
    rows = spark.range(4000).select(F.expr("CAST(1 + pmod(xxhash64(id), 63) AS INT)").alias("n"), "id")
    found = combination_packing.pack(rows.select("id", F.expr("unhex(repeat('01000000', n))").alias("ids")), window=64, grain=2)
    assert found.groupBy("id").count().where("count = 1").count() > 3600


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, ids binary")
    assert combination_packing.pack(df).count() == 0


def test_least_squares_meet_their_conditions():
    """At the best x no variable at 0 would lower the error by growing, and the others have no slope."""
    draw = np.random.default_rng(3)
    for _ in range(20):
        a, b = draw.random((8, 30)), draw.random(8) - 0.2
        x = combination_packing.non_negative_least_squares(a, b)
        slope = a.T @ (b - a @ x)
        assert (x >= 0).all() and slope.max() < 1e-6 and np.abs(slope[x > 0]).max(initial=0) < 1e-6


def test_combinations_fill_the_window_and_never_overdraw():
    found = combination_packing.combinations(12)
    assert len(set(found)) == len(found) == 19 and all(sum(sizes) == 12 and sorted(sizes, reverse=True) == list(sizes) for sizes in found)
    documents = np.array([5, 0, 9, 3, 3, 40, 2, 8, 1, 0, 0, 4])
    used = np.zeros(12, int)
    for sizes, times in combination_packing.repeats(documents):
        for size in sizes:
            used[size - 1] += times
    assert (used <= documents).all() and used[11] == 4 and used.sum() >= 0.9 * documents.sum() - 5
