"""Model behaviour on the smallest tables, with a small grid and few trees."""

import os

import pytest
from pyspark.sql import functions as F
from roadlens.ml import tuning as TU
from roadlens.ml.split import assign_folds
from roadlens.plans import labelled as LB


@pytest.fixture(scope="module")
def split(spark, small_dir):
    return LB.split_rows(spark, small_dir).checkpoint()


def _on_segment(x, p, q, eps=1e-9):
    d = [b - a for a, b in zip(p, q)]
    norm = sum(v * v for v in d)
    if norm == 0:
        return all(abs(a - b) < eps for a, b in zip(x, p))
    u = sum((xi - pi) * di for xi, pi, di in zip(x, p, d)) / norm
    return -eps <= u <= 1 + eps and all(abs(pi + u * di - xi) < 1e-7 for xi, pi, di in zip(x, p, d))


def test_cross_validation_marks_one_best(spark, split):
    train = assign_folds(split.filter(F.col("split") == "train")).checkpoint()
    got = TU.cross_validate(spark, train, "regression", TU.grid((2,), (2, 4), (0.2,)), parallelism=2).collect()
    assert len(got) == 2 and sum(r["best"] for r in got) == 1
