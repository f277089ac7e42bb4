"""Queries without a SQL statement, checked against a direct pandas
computation over the same split rows."""

import math

import numpy as np
import pytest

from roadlens.plans import labelled as LB


@pytest.fixture(scope="module")
def rows(spark, small_dir):
    return LB.split_rows(spark, small_dir).toPandas()


def _stand_in(pdf):
    held = pdf[pdf["split"].isin(["eval", "test"])].copy()
    held["predicted"] = np.maximum(1, held["total_traffic_volume"] + (held["hour"] * 7 + held["month"]) % 41 - 20)
    held["predicted_level"] = np.where(held["predicted"] > 100, "High",
                                       np.where(held["predicted"] > 50, "Medium", "Low"))
    return held


def test_scaling_stats(spark, small_dir, rows):
    got = {r["feature"]: r for r in LB.scaling_stats(spark, small_dir).collect()}
    train = rows[rows["split"] == "train"]
    for c in ["lat", "lon", "temp_c", "wind_speed", "hour", "month"]:
        x = train[c].astype(float)
        assert math.isclose(got[c]["mean"], x.mean(), rel_tol=1e-9)
        assert math.isclose(got[c]["std"], x.std(ddof=0), rel_tol=1e-9, abs_tol=1e-12)
        assert got[c]["nulls"] == int(x.isna().sum())
        assert got[c]["scale"] == (got[c]["std"] if got[c]["std"] != 0 else 1.0)


def test_category_vocabulary(spark, small_dir, rows):
    got = {(r["feature"], r["category"]): (r["slot"], r["rows"]) for r in LB.category_vocabulary(spark, small_dir).collect()}
    train = rows[rows["split"] == "train"]
    want = {}
    for c in ["day_of_week", "weather_summary", "location_name"]:
        counts = train[c].dropna().value_counts()
        for slot, value in enumerate(sorted(counts.index)):
            want[(c, value)] = (slot, int(counts[value]))
    assert got == want


def test_regression_metrics(spark, small_dir, rows):
    held = _stand_in(rows)
    got = {r["split"]: r for r in LB.regression_metrics(spark, small_dir).collect()}
    for split, part in held.groupby("split"):
        err = part["total_traffic_volume"] - part["predicted"]
        assert got[split]["rows"] == len(part)
        assert math.isclose(got[split]["mae"], err.abs().mean(), rel_tol=1e-9)
        assert math.isclose(got[split]["rmse"], math.sqrt((err ** 2).mean()), rel_tol=1e-9)


def test_classification_report(spark, small_dir, rows):
    held = _stand_in(rows)
    got = {(r["split"], r["row_label"]): r for r in LB.classification_report(spark, small_dir).collect()}
    for split, part in held.groupby("split"):
        a, p = part["congestion_level"], part["predicted_level"]
        f1s, sup = [], []
        for cls in ["High", "Low", "Medium"]:
            tp = int(((a == cls) & (p == cls)).sum())
            pc, sc = int((p == cls).sum()), int((a == cls).sum())
            prec = tp / pc if pc else 0.0
            rec = tp / sc if sc else 0.0
            f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
            r = got[(split, cls)]
            assert math.isclose(r["precision"], prec) and math.isclose(r["recall"], rec) and math.isclose(r["f1"], f1)
            assert r["support"] == sc
            f1s.append(f1)
            sup.append(sc)
        acc = float((a == p).mean())
        assert math.isclose(got[(split, "accuracy")]["f1"], acc)
        assert math.isclose(got[(split, "macro avg")]["f1"], sum(f1s) / 3)
        assert math.isclose(got[(split, "weighted avg")]["f1"], sum(f * s for f, s in zip(f1s, sup)) / sum(sup))
    metrics = {r["split"]: r for r in LB.classification_metrics(spark, small_dir).collect()}
    for split in metrics:
        assert math.isclose(metrics[split]["accuracy"], got[(split, "accuracy")]["f1"])
        assert math.isclose(metrics[split]["weighted_f1"], got[(split, "weighted avg")]["f1"])


def test_constant_baseline_metrics(spark, small_dir, rows):
    train = rows[rows["split"] == "train"]
    vols = sorted(train["total_traffic_volume"])
    lower_median = vols[(len(vols) - 1) // 2]
    mean = train["total_traffic_volume"].mean()
    counts = train["congestion_level"].value_counts()
    top = max(counts)
    majority = sorted(c for c in counts.index if counts[c] == top)[0]
    got = {r["split"]: r for r in LB.constant_baseline_metrics(spark, small_dir).collect()}
    for split in ("eval", "test"):
        part = rows[rows["split"] == split]
        y = part["total_traffic_volume"].astype(float)
        p = float((part["congestion_level"] == majority).mean())
        assert got[split]["rows"] == len(part)
        assert math.isclose(got[split]["mae"], (y - lower_median).abs().mean(), rel_tol=1e-9)
        assert math.isclose(got[split]["rmse"], math.sqrt(((y - mean) ** 2).mean()), rel_tol=1e-9)
        assert math.isclose(got[split]["accuracy"], p)
        assert math.isclose(got[split]["weighted_f1"], 2 * p * p / (1 + p))
