"""Quality rules as a ledger: each rule is evaluated once, and policies are applied to its result afterwards.

The ledger holds what was measured in each text and one bit for each rule that
the text fails.  A policy is a named version of a set of rules; it keeps the
texts that fail none of them.  Changing a policy, or asking what a rule is
worth, reads the bits alone and never the texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from roadlens.llm import tables

#: White space that parts words, as a regular expression and as the characters themselves.
SPACE, SPACES = r"[ \t-\r]+", " \t\n\x0b\x0c\r"

SYMBOLS = "#*$%&|<>"

#: What each rule rejects, in terms of the measurements.  A rule's place is its bit, so new rules go last.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 25 * n_words",
    "shouting": "n_words >= 10 AND 2 * n_capitals > word_chars",
}

#: Versions of the policy, each with the rules that it applies.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "2024-1": ["few_words", "repeated_words", "symbols", "repeated_lines"],
    "2024-2": list(RULES),
}


def mask(rules: list[str]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


@tables.working_columns("_words", "_lines", "_windows", "_repeats", "_sorted", "_same", "_found")
def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules need; a null text has none of anything.

    ``n_repeat_words`` counts the words that lie in a window of three words
    found twice or more in the text.  Columns named as a measurement are
    replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, SPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    bare = F.translate(whole, SPACES, "")
    df = df.withColumns({
        "_words": F.transform(words, lambda w: F.xxhash64(w)),
        "_lines": lines,
        "word_chars": F.length(bare).cast("long"),
        "n_symbols": (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long"),
        "n_capitals": F.length(F.regexp_replace(whole, r"\P{Lu}+", "")).cast("long"),
    })
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        # The hash of each window of three words, in the order of the text.
        "_windows": F.expr("""CASE WHEN size(_words) >= 3 THEN zip_with(
            zip_with(slice(_words, 1, size(_words) - 2), slice(_words, 2, size(_words) - 2), (a, b) -> xxhash64(a, b)),
            slice(_words, 3, size(_words) - 2), (ab, c) -> xxhash64(ab, c)) ELSE array() END"""),
    }).drop("_words", "_lines")
    df = df.withColumn("_repeats", F.size("_windows") > F.size(F.array_distinct("_windows")))
    # Only texts that repeat a window sort theirs with their places, so that equal ones are neighbours.
    df = df.withColumn("_sorted", F.expr("""CASE WHEN _repeats THEN
        array_sort(transform(_windows, (w, i) -> struct(w AS w, i AS i))) END""")).drop("_windows")
    df = df.withColumn("_same", F.expr("""zip_with(slice(_sorted, 1, size(_sorted) - 1), slice(_sorted, 2, size(_sorted) - 1),
        (a, b) -> a.w = b.w)"""))
    df = df.withColumn("_found", F.expr("""array_sort(array_compact(zip_with(_sorted,
        zip_with(concat(array(false), _same), concat(_same, array(false)), (before, after) -> before OR after),
        (s, repeated) -> CASE WHEN repeated THEN s.i END)))""")).drop("_sorted", "_same")
    # A window covers three words, or as many as lie before the next repeated window.
    covered = F.expr("""aggregate(zip_with(slice(_found, 1, size(_found) - 1), slice(_found, 2, size(_found) - 1),
        (a, b) -> least(3, b - a)), 3L, (n, x) -> n + x)""")
    return df.withColumn("n_repeat_words", F.when(F.col("_repeats"), covered).otherwise(F.lit(0).cast("long"))).drop(
        "_found", "_repeats")


def ledger(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with its measurements and ``failed``, a bit for each rule that the text fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long") for i, rule in enumerate(RULES.values())]
    return measure(df, text).withColumn("failed", reduce(Column.bitwiseOR, bits))


def keeps(policy: str, failed: str = "failed") -> Column:
    """Whether a version of the policy keeps a text, by the bits in its ledger."""
    return F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str, failed: str = "failed") -> DataFrame:
    """For each rule of a policy: how many texts fail it, fail it alone, and would stay without it.

    A group for each set of failed rules comes first, so few rows are compared
    with the rules, however many texts there are.
    """
    applied = F.col(failed).bitwiseAND(F.lit(mask(POLICIES[policy])))
    sets = rows.groupBy(applied.alias("_bits")).agg(F.count(F.lit(1)).alias("_n"))

    def count(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_n"))), F.lit(0))

    found = [F.struct(F.lit(rule).alias("rule"), count(F.col("_bits").bitwiseAND(F.lit(mask([rule]))) != 0).alias("n_failed"),
                      count(F.col("_bits") == mask([rule])).alias("n_failed_alone"),
                      count(F.col("_bits").bitwiseAND(F.lit(~mask([rule]))) == 0).alias("n_kept_without"))
             for rule in POLICIES[policy]]
    return sets.agg(F.array(*found).alias("_rules")).select(F.inline("_rules"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the rules find in every document, and whether the latest policy keeps it."""
    found = ledger(tables.read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        (~keeps("base")).alias("base_failed"), keeps("2024-2").alias("kept"), "failed")
