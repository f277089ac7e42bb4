"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before has kept.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from roadlens.llm import language, line_dedup, packing, quality_rules, similar_sets, tables

#: Texts go if less than this share of their words is in their main language.
LEAST_SHARE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose words are mostly in one known language; those without letters go.

    If no document says its language, none is known, and all texts with letters stay.
    """
    model = language.train(docs.where(~language.held_out()))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.label(docs, model, [F.struct(*docs.columns).alias("row")], text="text")
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SHARE)).select("row.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the latest quality policy keeps.

    The bits pass through a generator before the policy reads them: a filter on
    top of the rules would otherwise be planned into them and evaluate them
    many times.
    """
    ledger = quality_rules.ledger(docs.select(F.struct(*docs.columns).alias("row"), "text"))
    once = ledger.select("row", F.explode(F.array("failed")).alias("failed"))
    return once.where(quality_rules.keeps("2024-2")).select("row.*")


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many sources share; those that had nothing else go."""
    removed = "_" + max(docs.columns, key=len)  # longer than any other name
    left = line_dedup.remove_shared_lines(docs, removed=removed)
    left = left.where((F.col(removed) == 0) | F.col("text").rlike(r"\S"))
    length = F.when(F.col(removed) > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", length).select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``row`` with a ``number`` of its own that stays the same whenever it is read.

    Rows of stored tables are numbered by their file and place in it.  Others
    are stored first, as their numbers would change if they were made again.
    """
    row = F.struct(*docs.columns).alias("row")
    try:
        placed = docs.select(row, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    except AnalysisException:
        return tables.keep(docs.select(row, F.monotonically_increasing_id().alias("number")), "numbered")
    files = sorted(r.file for r in placed.select("file").distinct().collect())
    starts = docs.sparkSession.createDataFrame([(file, i << 40) for i, file in enumerate(files)], "file string, start long")
    # One row for each file.
    return placed.join(F.broadcast(starts), "file").select("row", (F.col("start") + F.col("place")).alias("number"))


def one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: one with the least id, or any if none has an id.

    Rows are told apart by a number of their own, as ids can repeat or be missing.
    """
    rows = numbered(docs)
    found = similar_sets.similar_groups(rows.select("number", "row.text"), doc_id="number")
    groups = tables.keep(found.select("number", "component_id"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number")).alias("first")
    stay = rows.select("number", "row.doc_id").join(groups, "number").groupBy("component_id").agg(first).select("first.number")
    return rows.join(groups.join(stay, "number", "left_anti"), "number", "left_anti").select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 4096."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_language),
    ("quality rules", good_quality),
    ("line dedup", own_lines),
    ("near duplicates", one_of_similar),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to shared storage and read back."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
