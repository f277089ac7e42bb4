"""Remove lines that many sites share, such as licence notes, menus and footers.

A HyperLogLog sketch of the sites of each distinct line, merged by aggregation,
estimates the line's spread.  Only lines whose estimate is too close to the
threshold to be sure get an exact count of their sites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadlens.llm import tables

#: log2 of a sketch's buckets; estimates are within about 1.6 % (one standard error).
SKETCH_BITS = 12

#: Estimates this share away from the threshold are taken as they are: six standard errors.
SURE = 0.1

SPACES = " \t\r\x0b\x0c"


def _lines(docs: DataFrame) -> DataFrame:
    """One row for each line that isn't blank: its document, site, place and two hashes."""
    line = F.btrim("_line", F.lit(SPACES))
    return (
        docs.select("_id", "_text_hash", "_site", F.posexplode(F.split("_text", "\n")).alias("_place", "_line"))
        .where(line != "")
        .select("_id", "_text_hash", "_site", "_place",
                F.xxhash64(F.lit(0), line).alias("_one"), F.xxhash64(F.lit(1), line).alias("_two"))
    )


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Every place of every line found on ``min_sites`` sites or more, with the line's first place."""
    line = ["_one", "_two"]
    spread = lines.groupBy(*line).agg(F.hll_sketch_estimate(F.hll_sketch_agg("_site", SKETCH_BITS)).alias("_sites"))
    likely = spread.where(F.col("_sites") >= int(min_sites * (1 - SURE)))
    places = tables.keep(lines.join(likely, line), "shared-lines")
    unsure = places.where(F.col("_sites") <= int(min_sites * (1 + SURE)) + 1)
    exact = unsure.groupBy(*line, "_site").count().groupBy(*line).agg(F.count("_site").alias("_exact"))
    first = places.groupBy(*line).agg(F.min(F.struct("_id", "_text_hash", "_place")).alias("_first"))
    decided = first.join(exact, line, "left").where(F.coalesce("_exact", F.lit(min_sites)) >= min_sites)
    return places.join(decided.select(*line, "_first"), line)


@tables.working_columns("_id", "_text_hash", "_gone", "_split", "_left")
def remove_shared_lines(df: DataFrame, min_sites: int = 10, keep_first: bool = True,
                        doc_id: str = "doc_id", text: str = "text", site: str | Column = "source",
                        removed: str = "n_removed_lines") -> DataFrame:
    """``df`` without the lines that stand on ``min_sites`` sites or more; ``removed`` counts them.

    Lines are compared without spaces, tabs and carriage returns at their ends,
    and blank ones stay.
    Short lines count like long ones, as menu entries are short.  With ``keep_first`` the line stays at its
    first place (in the order of ``doc_id``), so no wording leaves the corpus
    and one copy of a document that many sites carry keeps its text.  Order
    and wording of other lines don't change.  A null text stays null.  A
    document without a site adds nothing to a line's spread, but loses shared
    lines too.  Rows that repeat id and text are treated as one document.
    """
    site = df[site] if isinstance(site, str) else site
    docs = df.select(F.col(doc_id).alias("_id"), F.xxhash64(F.lit(0), text).alias("_text_hash"),
                     site.cast("string").alias("_site"), F.col(text).alias("_text"))
    places = shared_lines(_lines(docs), min_sites)
    if keep_first:
        places = places.where(~F.struct("_id", "_text_hash", "_place").eqNullSafe(F.col("_first")))
    gone = places.groupBy("_id", "_text_hash").agg(F.collect_set("_place").alias("_gone"))
    rows = df.drop(removed).withColumn("_text_hash", F.xxhash64(F.lit(0), text)).alias("d").join(
        gone.alias("g").hint("merge"), F.col(f"d.{doc_id}").eqNullSafe(F.col("g._id")) & (F.col("d._text_hash") == F.col("g._text_hash")), "left")
    rows = rows.withColumn("_split", F.when(F.col("_gone").isNotNull(), F.split(F.col(f"d.{text}"), "\n")))
    rows = rows.withColumn("_left", F.expr("array_except(sequence(0, size(_split) - 1), _gone)"))
    new_text = F.when(F.col("_gone").isNull(), F.col(f"d.{text}")).otherwise(
        F.expr("array_join(transform(_left, i -> _split[i]), '\n')"))
    columns = [new_text.alias(c) if c == text else F.col(f"d.`{c}`") for c in df.columns if c != removed]
    return rows.select(*columns, F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).alias(removed))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return remove_shared_lines(tables.read(spark, data_dir, "documents"))
