"""Grid search by k-fold cross-validation for the two boosted-tree models.

Boosting adds trees one at a time, and without row or feature subsampling
the first m trees of a longer ensemble are exactly the ensemble trained with
m trees.  So each (depth, step, fold) is fitted once with the largest tree
count, and every smaller count in the grid is scored from a prefix of its
trees.  Fits for different settings and folds run as concurrent Spark jobs.

A long search can keep its scores: one row per setting and fold, tied to the
content of the training rows.  Called again with the same folder, it fits only
what has no score yet; other rows, folds or seeds start afresh.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, as_completed

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from roadlens.ml import models as MD
from roadlens.ml.features import TREE_INPUTS
from roadlens.ml.smote import oversample

DEPTHS = (3, 5, 7)
TREES = (50, 100, 150)
STEPS = (0.01, 0.1, 0.2)


def grid(depths=DEPTHS, trees=TREES, steps=STEPS) -> list[tuple[int, int, float]]:
    return [(d, t, s) for d in depths for t in trees for s in steps]


def _tree_sums(model, df: DataFrame, cuts: list[int], name: str) -> DataFrame:
    """Add ``{name}_{m}`` = weighted sum of the first m trees' outputs."""
    out = df
    weights = list(model.treeWeights)
    for i, tree in enumerate(model.trees):
        out = tree.copy().setFeaturesCol(TREE_INPUTS).setPredictionCol(f"{name}_t{i}").transform(out)
    for m in cuts:
        total = F.lit(0.0)
        for i in range(min(m, len(weights))):
            total = total + F.col(f"{name}_t{i}") * weights[i]
        out = out.withColumn(f"{name}_{m}", total)
    return out.drop(*[f"{name}_t{i}" for i in range(len(weights))])


def _prepared(rows: DataFrame, kind: str, fold: int, folds_cache: dict):
    """Per fold, once: fitted preprocessing and the encoded (for the
    classifier, oversampled) training part, checkpointed so that every
    setting reuses it and lost executors recompute nothing upstream."""
    if fold not in folds_cache:
        train = rows.filter(F.col("fold") != fold)
        if kind == "regression":
            pre, encoded = MD.prepare_regressor(train)
            folds_cache[fold] = (pre, None, encoded.checkpoint())
        else:
            pre, indexer, encoded = MD.prepare_classifier(train, oversample)
            folds_cache[fold] = (pre, indexer, encoded.checkpoint())
    return folds_cache[fold]


def _encode(pre, df: DataFrame) -> DataFrame:
    return pre.transform(df)


def _regression_fold(rows: DataFrame, fold: int, depth: int, step: float, cuts: list[int], seed: int,
                     cache: dict) -> dict[int, float]:
    pre, _, encoded = cache[fold]
    model = MD.fit_prepared_regressor(pre, encoded, depth, max(cuts), step, seed)
    held = _encode(pre, rows.filter(F.col("fold") == fold))
    scored = _tree_sums(model.stages[-2], held, cuts, "_p")
    actual = F.col(MD.VOLUME).cast("double")
    row = scored.agg(*[F.avg(F.abs(actual - F.expm1(F.col(f"_p_{m}")))).alias(str(m)) for m in cuts]).collect()[0]
    return {m: row[str(m)] for m in cuts}


def _classification_fold(rows: DataFrame, fold: int, depth: int, step: float, cuts: list[int], seed: int,
                         cache: dict) -> dict[int, float]:
    pre, indexer, encoded = cache[fold]
    model = MD.fit_prepared_classifier(pre, indexer, encoded, depth, max(cuts), step, seed)
    ovr = model.stages[-2]
    labels = list(indexer.labels)
    held = _encode(pre, rows.filter(F.col("fold") == fold))
    for k, binary in enumerate(ovr.models):
        held = _tree_sums(binary, held, cuts, f"_c{k}")
    aggs = []
    for m in cuts:
        margins = [F.col(f"_c{k}_{m}") for k in range(len(labels))]
        best = F.lit(0)
        top = margins[0]
        for k in range(1, len(margins)):
            best = F.when(margins[k] > top, F.lit(k)).otherwise(best)
            top = F.greatest(top, margins[k])
        predicted = F.element_at(F.array(*[F.lit(x) for x in labels]), best + 1)
        aggs.append(F.avg((predicted == F.col(MD.LABEL)).cast("double")).alias(str(m)))
    row = held.agg(*aggs).collect()[0]
    return {m: row[str(m)] for m in cuts}


SCORES = "rows_digest string, kind string, seed int, folds int, fold int, max_depth int, trees int, step double, score double"


def rows_digest(rows: DataFrame) -> str:
    """The number of rows and two sums of their hashes, which together stand for their content in any order."""
    hashed = rows.select(*[F.xxhash64(F.lit(salt), *sorted(rows.columns)).cast("decimal(38,0)").alias(f"h{salt}") for salt in (1, 2)])
    return "-".join(map(str, hashed.agg(F.count(F.lit(1)), F.sum("h1"), F.sum("h2")).first()))


def _known_scores(spark: SparkSession, path: str, search: tuple) -> dict[tuple[int, int, int, float], float]:
    """Scores that an earlier call of the same search has left, by fold and setting."""
    try:
        kept = spark.read.schema(SCORES).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {(r.fold, r.max_depth, r.trees, r.step): r.score for r in kept.collect() if (r.rows_digest, r.kind, r.seed, r.folds) == search}


def cross_validate(spark: SparkSession, rows: DataFrame, kind: str, settings: list[tuple[int, int, float]],
                   folds: int = 3, seed: int = 42, parallelism: int = 4, scores: str | None = None) -> DataFrame:
    """Mean cross-validated score of every setting.

    ``rows`` are training rows with a ``fold`` column.  ``kind`` is
    ``"regression"`` (mean absolute error in vehicles, lower is better) or
    ``"classification"`` (accuracy, higher is better).  Returns one row per
    setting with ``best`` marking the winner (ties: fewer trees, then smaller
    depth, then smaller step).  ``scores`` names a folder where finished scores
    are kept and looked up; without it, every setting is fitted.
    """
    search = (rows_digest(rows), kind, seed, folds) if scores else ()
    found = _known_scores(spark, scores, search) if scores else {}
    missing: dict[tuple[int, int, float], list[int]] = {}
    for f in range(folds):
        for d, t, s in sorted(settings):
            if (f, d, t, s) not in found:
                missing.setdefault((f, d, s), []).append(t)
    fold_fn = _regression_fold if kind == "regression" else _classification_fold
    cache: dict = {}
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, folds))) as pool:
        list(pool.map(lambda f: _prepared(rows, kind, f, cache), sorted({f for f, _, _ in missing})))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        jobs = {pool.submit(fold_fn, rows, f, d, s, cuts, seed, cache): (f, d, s) for (f, d, s), cuts in missing.items()}
        failed = None
        for job in as_completed(jobs):
            if job.cancelled():
                continue
            if job.exception():  # start no more, but keep what is finished
                failed = failed or job.exception()
                for other in jobs:
                    other.cancel()
                continue
            f, d, s = jobs[job]
            new = {(f, d, t, s): score for t, score in job.result().items()}
            found |= new
            if scores:
                spark.createDataFrame([(*search, *key, float(score)) for key, score in new.items()], SCORES).coalesce(
                    1).write.mode("append").parquet(scores)
    if failed:
        raise failed
    means = {(d, t, s): sum(found[f, d, t, s] for f in range(folds)) / folds for d, t, s in settings}
    metric = "mean_mae" if kind == "regression" else "mean_accuracy"
    sign = 1.0 if kind == "regression" else -1.0
    winner = min(means, key=lambda k: (sign * means[k], k[1], k[0], k[2]))
    schema = StructType([
        StructField("max_depth", IntegerType()), StructField("trees", IntegerType()),
        StructField("step", DoubleType()), StructField(metric, DoubleType()), StructField("best", BooleanType()),
    ])
    data = [(d, t, float(s), float(means[(d, t, s)]), (d, t, s) == winner) for d, t, s in sorted(means)]
    return spark.createDataFrame(data, schema)


def best_setting(results: DataFrame) -> tuple[int, int, float]:
    row = results.filter(F.col("best")).collect()[0]
    return int(row["max_depth"]), int(row["trees"]), float(row["step"])
