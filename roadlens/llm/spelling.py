"""Group spelling variants: words one edit apart, led by a much more common form.

One inserted, deleted or replaced character leaves all before it and all after
it in place.  So two words are one edit apart exactly if their common prefix
and suffix together reach the longer length less one.  Words meet in groups
that agree on all but a short span of characters, and within the groups dense
matrices of code points are compared, one block against another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from roadlens.llm import tables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Cells of one matrix in a comparison, which bounds its memory.
CELLS = 1 << 22

#: A span is two characters wide, or a sixteenth of a long word.
SPANS = 16


def letter_runs(text: str | Column, least: int = 1) -> Column:
    """The longest runs of A-Z, a-z and U+00C0 to U+00FF in a text, of ``least`` characters or more."""
    return F.regexp_extract_all(text, F.lit(rf"[A-Za-zÀ-ÿ]{{{least},}}"), F.lit(0))


def lower_ascii(word: Column) -> Column:
    """``word`` with A-Z in lower case and all else as it is."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def _meeting_places(word: str) -> Column:
    """Where a word meets its neighbours, as (longer length, span, characters outside the span).

    The edit lies in one span of the longer word.  What surrounds the span is
    the same in both, whether a word is the longer or the shorter one.
    """
    return F.expr(f"""flatten(transform(array(length({word}), length({word}) + 1), longer ->
        transform(sequence(0, (longer - 1) DIV greatest(2, ceil(longer / {SPANS}))), span -> struct(
            longer, span,
            concat(left({word}, CAST(span * greatest(2, ceil(longer / {SPANS})) AS INT)),
                   right({word}, CAST(longer - (span + 1) * greatest(2, ceil(longer / {SPANS})) AS INT))) AS outside))))""")


def _code_points(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The words' code points as rows padded at the end, and the same from their last character back."""
    forward = words.astype(f"U{width}").view(np.uint32).reshape(-1, width)
    places = np.char.str_len(words)[:, None] - 1 - np.arange(width)
    return forward, np.where(places >= 0, np.take_along_axis(forward, np.maximum(places, 0), 1), 0)


def _shared(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many characters each pair of different rows has in common before the first difference."""
    return (one != two).argmax(1)


def close_pairs(longer: int, span: int, words: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of one group each whose words differ by one edit within the given spans of the longer word.

    ``group`` numbers the groups in order, and ``span`` has each row's span.
    Rows are compared with those 1, 2, 3... further on, all groups at once.
    """
    length = np.char.str_len(words)
    forward, backward = _code_points(words, longer)
    last = np.searchsorted(group, group, "right")
    step, left, right = max(1, CELLS // longer), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for shift in range(1, int((last - np.arange(len(words))).max(initial=1))):
        rows = np.flatnonzero(np.arange(len(words)) + shift < last)
        for first in range(0, len(rows), step):
            one = rows[first:first + step]
            two = one + shift
            before = _shared(forward[one], forward[two])
            near = (np.maximum(length[one], length[two]) == longer) & (before + _shared(backward[one], backward[two]) >= longer - 1)
            # A pair can meet in several spans; the one that its first difference lies in counts.
            near &= before // max(2, -(-longer // SPANS)) == span[one]
            left.append(one[near])
            right.append(two[near])
    return np.concatenate(left), np.concatenate(right)


def near_words(counts: DataFrame) -> DataFrame:
    """Each pair of words one edit apart, in both directions: ``word``, ``near`` and ``near_n``.

    ``counts`` has different words, never null, and how often each occurs
    (``word``, ``n``).  A group's words of up to 32 characters differ in two
    places at most, so its size is bounded by the alphabet and not by the data.
    """
    met = counts.select(F.explode(_meeting_places("word")).alias("_at"), "word", "n").groupBy("_at").agg(
        F.collect_list("word").alias("words"), F.collect_list("n").alias("ns")).where(F.size("words") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longer, span = (batch.column(i).to_numpy() for i in (0, 1))
            for length in np.unique(longer):
                some = pa.array(np.flatnonzero(longer == length))
                lists, ns = batch.column(2).take(some), batch.column(3).take(some).flatten()
                group = np.repeat(np.arange(len(some)), lists.value_lengths().to_numpy())
                words = lists.flatten()
                one, two = close_pairs(int(length), span[longer == length][group], np.array(words.to_pylist(), str), group)
                there, back = pa.array(np.concatenate([one, two])), pa.array(np.concatenate([two, one]))
                yield pa.RecordBatch.from_arrays([words.take(there), words.take(back), ns.take(back)], names=["word", "near", "near_n"])

    return met.select("_at.longer", "_at.span", "words", "ns").mapInArrow(run, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends.

    A form is more common than its word, so there are no circles.  Each turn
    doubles the steps that are followed, and is saved.
    """
    links = tables.keep(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not links.where("moved").isEmpty():
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = tables.keep(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return links.drop("moved")


def variant_forms(occurrences: DataFrame, word: str = "word", least_length: int = 7, least_count: int = 2,
                  times: int = 10) -> DataFrame:
    """Each word's more common form, from one row for each occurrence of a word.

    Words of at least ``least_length`` characters and ``least_count``
    occurrences take part; null ones don't.  ``form`` is the most common word
    one edit away (ties: the first in code-point order) if it occurs ``times``
    as often, else null; ``root`` is where forms lead in the end.  Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.
    """
    counts = occurrences.where(F.length(word) >= least_length).groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    counts = tables.keep(counts.where(F.col("n") >= least_count), "words")
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    common = -F.col("_best.less") >= times * F.col("n")
    found = tables.keep(counts.join(best, "word", "left").select(
        "word", F.when(common, F.col("_best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("_best.less")).alias("form_n")), "forms")
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
