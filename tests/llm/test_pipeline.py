"""Stages of the corpus pipeline on rows made up for these tests."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("stored", [False, True])
def test_one_row_stays_of_copies_with_repeated_or_missing_ids(spark, tmp_path, stored):
    one, two, three = (" ".join(f"{name}{i}" for i in range(30)) for name in ("one", "two", "three"))
    rows = [(5, one), (5, one), (None, one), (3, one), (None, two), (None, two), (5, three), (8, None), (None, None)]
    docs = spark.createDataFrame([(*r, 7, "x") for r in rows], "doc_id long, text string, number int, row string").repartition(3)
    if stored:
        docs.write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    found = [tuple(r) for r in corpus_pipeline.one_of_similar(spark, docs, "").collect()]
    want = [(3, one), (None, two), (5, three), (8, None), (None, None)]
    assert sorted(found, key=str) == sorted([(*r, 7, "x") for r in want], key=str)


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "some words", None), (2, "日本", None), (3, "12 !?", None), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {1, 2}


def test_good_texts_stay_with_all_their_columns(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(1, good, 7, "x", 9), (2, "few words", 7, "x", 9), (3, None, 7, "x", 9), (4, "same old words " * 40, 7, "x", 9), (5, good, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, failed int, row string, n_words int")
    found = corpus_pipeline.good_quality(spark, docs, "")
    assert found.columns == docs.columns and sorted(tuple(r) for r in found.collect()) == [rows[0], rows[4]]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_distinct") <= 6
