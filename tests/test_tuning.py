"""A grid search that breaks off and goes on, with scores made up for these tests."""

import pytest

from roadlens.ml import tuning as TU


@pytest.fixture
def fits(monkeypatch):
    """Fits as (fold, depth, step, tree counts); the fourth of the first search fails."""
    made = []

    def fold(rows, fold, depth, step, cuts, seed, cache):
        made.append((fold, depth, step, tuple(cuts)))
        if len(made) == 4:
            raise RuntimeError("made up for the test: the job is stopped")
        return {t: depth + t / 100 + step + fold for t in cuts}

    monkeypatch.setattr(TU, "_regression_fold", fold)
    monkeypatch.setattr(TU, "_prepared", lambda *_: None)
    return made


def test_a_search_goes_on_where_it_stopped(spark, tmp_path, fits):
    rows = spark.createDataFrame([(i, float(i), i % 3) for i in range(30)], "id long, x double, fold int")
    settings, path = TU.grid((2, 3), (5, 10), (0.1,)), str(tmp_path / "scores")
    search = lambda rows, **more: TU.cross_validate(spark, rows, "regression", settings, parallelism=1, scores=path, **more)
    with pytest.raises(RuntimeError):
        search(rows)
    assert 4 <= len(fits) <= 6
    found = search(rows.repartition(5))
    assert len(fits) == 7 and len(set(fits)) == 6  # only the stopped one came again
    assert {(r.max_depth, r.trees): round(r.mean_mae, 6) for r in found.collect()} == {(2, 5): 3.15, (2, 10): 3.2, (3, 5): 4.15, (3, 10): 4.2}
    assert TU.best_setting(found) == (2, 5, 0.1)
    search(rows)
    assert len(fits) == 7
    TU.cross_validate(spark, rows, "regression", TU.grid((2,), (5, 20), (0.1,)), parallelism=1, scores=path)
    assert fits[7:] == [(f, 2, 0.1, (20,)) for f in range(3)]  # only the new tree count
    search(rows.withColumn("x", rows.x + (rows.id == 7).cast("int")))
    assert len(fits) == 16  # other rows, so all anew
    search(rows, seed=1)
    assert len(fits) == 22
    TU.cross_validate(spark, rows, "regression", settings, parallelism=1)
    assert len(fits) == 28  # nobody asked for kept scores
