"""Score texts by how well each word follows from the words on both its sides.

A small network reads the two words before and the two after a masked word and
gives the probability of its class of words: that of a group of classes times
that of the class within the group, so no word needs all classes.  The word's
share of its class, from counts of every word of the table, makes this the
probability of the word itself.  The sum of the logarithms over all words of a
text is its pseudo-log-likelihood: low for scrambled, repeated or foreign text.

Vocabulary and training cover the whole table.  Every word is masked in one
round.  In each round every partition improves the network on the words masked
in it, and Spark averages the results.  Only the network and the classes' totals, which have a fixed size,
reach the driver; the vocabulary stays in a Spark table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from roadlens.llm import tables, words

#: The commonest words have a class each; all others share classes by their last two letters.
COMMON, ENDINGS = 385, 127

#: All classes fall into groups of equal size.
GROUPS, MEMBERS = 32, (COMMON + ENDINGS) // 32

#: The class of what lies beyond a text's ends.
OUTSIDE = COMMON + ENDINGS

#: Where the words that the network reads stand.
AROUND = (-2, -1, 1, 2)

EMBEDDED, HIDDEN = 12, 24

#: Each word is masked for training in one of so many rounds.
ROUNDS = 3

BATCH = 8192


def endings(data: np.ndarray, found: words.Words) -> np.ndarray:
    """The class that each word has unless it is a common one."""
    last = data[found.end - 1].astype(np.int64) * 256 + data[np.maximum(found.end - 2, found.start)]
    return COMMON + last % ENDINGS


def word_classes(data: np.ndarray, offsets: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, words.Words]:
    """The class of each word of a block, with two OUTSIDE classes around each text, the words' places, and the words."""
    data = words.LOWER[data]
    found = words.split(data, offsets, words.LETTERS[data])
    classes = endings(data, found)
    if len(common):
        at = np.minimum(np.searchsorted(common, found.hash), len(common) - 1)
        classes = np.where(common[at] == found.hash, at, classes)
    place = np.arange(len(classes)) + 2 + 2 * np.repeat(np.arange(len(offsets) - 1), np.diff(found.before))
    padded = np.full(len(classes) + 2 * len(offsets), OUTSIDE, np.int64)
    padded[place] = classes
    return padded, place, found


def round_of(found: words.Words, rounds: int) -> np.ndarray:
    """The round in which each word is masked, by its hash and its place in its text, wherever the text stands."""
    place = np.arange(len(found.hash)) - np.repeat(found.before[:-1], np.diff(found.before))
    return words.mix(found.hash + place.astype(np.uint64)) % np.uint64(rounds)


def log_softmax(score: np.ndarray) -> np.ndarray:
    score = score - score.max(1, keepdims=True)
    return score - np.log(np.exp(score).sum(1, keepdims=True))


def rows_by_group(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group that occurs, with its rows."""
    ends = np.cumsum(np.bincount(group, minlength=GROUPS))
    for one, rows in enumerate(np.split(np.argsort(group, kind="stable"), ends[:-1])):
        if len(rows):
            yield one, rows


class Network:
    """Embeddings of the words around, one hidden layer, a softmax over groups and one over each group's classes."""

    SHAPES = ((OUTSIDE + 1, EMBEDDED), (len(AROUND) * EMBEDDED, HIDDEN), (HIDDEN,),
              (HIDDEN, GROUPS), (GROUPS,), (GROUPS, HIDDEN, MEMBERS), (GROUPS, MEMBERS))

    def __init__(self, values: np.ndarray | None = None, seed: int = 5):
        sizes = [int(np.prod(s)) for s in self.SHAPES]
        if values is None:
            random = np.random.default_rng(seed)
            values = np.concatenate([random.normal(0, 0.3, n) for n in sizes])
        self.values = values.astype(np.float32)
        parts = np.split(self.values, np.cumsum(sizes)[:-1])
        (self.embedding, self.inner, self.inner_bias, self.group, self.group_bias, self.member, self.member_bias) = (
            part.reshape(shape) for part, shape in zip(parts, self.SHAPES))  # views: changing them changes values

    def forward(self, padded: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
        around = padded[place[:, None] + np.array(AROUND)]
        read = self.embedding[around].reshape(len(place), -1)
        hidden = np.tanh(read @ self.inner + self.inner_bias)
        return around, read, hidden, log_softmax(hidden @ self.group + self.group_bias)

    def log_probability(self, padded: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The logarithm of each word's probability, given the words around it."""
        out = np.empty(len(place))
        for first in range(0, len(place), BATCH):
            part = place[first:first + BATCH]
            group, member = np.divmod(padded[part], MEMBERS)
            *_, hidden, by_group = self.forward(padded, part)
            out[first:first + BATCH] = by_group[np.arange(len(part)), group]
            for one, rows in rows_by_group(group):
                within = log_softmax(hidden[rows] @ self.member[one] + self.member_bias[one])
                out[first + rows] += within[np.arange(len(rows)), member[rows]]
        return out

    def learn(self, padded: np.ndarray, place: np.ndarray, squares: "Network", rate: float = 0.1) -> None:
        """One step towards the masked words' classes; ``squares`` holds the sums of squared slopes so far."""
        group, member = np.divmod(padded[place], MEMBERS)
        around, read, hidden, by_group = self.forward(padded, place)
        slopes = Network(np.zeros(len(self.values)))
        slope = np.exp(by_group)
        slope[np.arange(len(place)), group] -= 1
        slopes.group[:], slopes.group_bias[:] = hidden.T @ slope, slope.sum(0)
        back = slope @ self.group.T
        for one, rows in rows_by_group(group):
            slope = np.exp(log_softmax(hidden[rows] @ self.member[one] + self.member_bias[one]))
            slope[np.arange(len(rows)), member[rows]] -= 1
            slopes.member[one], slopes.member_bias[one] = hidden[rows].T @ slope, slope.sum(0)
            back[rows] += slope @ self.member[one].T
        back *= 1 - hidden**2
        slopes.inner[:], slopes.inner_bias[:] = read.T @ back, back.sum(0)
        down = (back @ self.inner.T).reshape(-1, EMBEDDED)
        slopes.embedding[:] = np.stack([np.bincount(around.ravel(), d, OUTSIDE + 1) for d in down.T], 1)
        mean = slopes.values / len(place)
        squares.values += mean**2
        self.values -= rate * mean / np.sqrt(squares.values + 1e-8)


@dataclass
class Model:
    """``common`` (sorted hashes), the network, and how often each word of a shared class occurs.

    ``counts`` has a row for each such word: ``word``, its hash, and ``n``.
    ``totals[c]`` is the sum of ``n`` over the words of class ``c``.
    """

    common: np.ndarray
    network: Network
    counts: DataFrame
    totals: np.ndarray
    n_words: int


def vocabulary(df: DataFrame, text: str) -> tuple[np.ndarray, DataFrame, np.ndarray, int]:
    """The common words, the table of all others, their number in each class, and the table's rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in words.blocks(batch.column(0)):
                data = words.LOWER[data]
                found = words.split(data, offsets, words.LETTERS[data])
                value, first, n = np.unique(found.hash, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value.view(np.int64)), pa.array(endings(data, found)[first]), pa.array(n)], names=["word", "class", "n"])

    counts = df.select(text).mapInArrow(count, "word long, class long, n long").groupBy("word").agg(
        F.min("class").alias("class"), F.sum("n").alias("n"))
    counts = tables.keep(counts, "vocabulary")
    top = [r["word"] for r in counts.orderBy(F.desc("n"), "word").limit(COMMON).collect()]
    others, totals, n_words = counts.where(~F.col("word").isin(top)), np.zeros(OUTSIDE), 0
    for r in others.groupBy("class").agg(F.sum("n").alias("total"), F.count("word").alias("n_words")).collect():
        totals[r["class"]] = r["total"]
        n_words += r["n_words"]
    return np.sort(np.array(top, np.int64).view(np.uint64)), others.select("word", "n"), totals, n_words


def train(df: DataFrame, text: str = "text", rounds: int = ROUNDS) -> Model:
    """The vocabulary and the network, learned from all texts."""
    (common, counts, totals, n_words), network = vocabulary(df, text), Network()

    def improve(start: np.ndarray, turn: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, squares, learned = Network(start), Network(np.zeros(len(start))), 0
            waiting, n_waiting = [], 0

            def step() -> int:
                shift = np.cumsum([0, *(len(p) for p, _ in waiting[:-1])])
                place = np.concatenate([m + s for (_, m), s in zip(waiting, shift)])
                own.learn(np.concatenate([p for p, _ in waiting]), place, squares)
                return len(place)

            for batch in batches:
                for _, data, offsets in words.blocks(batch.column(0), 1 << 17):
                    padded, place, found = word_classes(data, offsets, common)
                    masked = place[round_of(found, rounds) == turn]
                    waiting.append((padded, masked))
                    n_waiting += len(masked)
                    if n_waiting >= 1024:
                        learned += step()
                        waiting, n_waiting = [], 0
            if n_waiting:
                learned += step()
            if learned:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(start)), pa.int32()), pa.array(own.values.astype(float) * learned),
                     pa.array(np.full(len(start), learned))], names=["i", "value", "n"])

        return run

    for turn in range(rounds):
        improved = df.select(text).mapInArrow(improve(network.values, turn), "i int, value double, n long")
        mean = improved.groupBy("i").agg((F.sum("value") / F.sum("n")).alias("value")).toArrow()
        if not mean.num_rows:
            continue
        values = np.empty(len(network.values))
        values[mean["i"].to_numpy()] = mean["value"].to_numpy()
        network = Network(values)
    return Model(common, network, counts, totals, n_words)


def score(df: DataFrame, model: Model, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``n_words``, ``log_likelihood`` (a sum) and ``per_word`` (its mean).

    A text without letters has no words, a sum of 0 and no mean.  Each shared
    class leaves one occurrence for words that the model hasn't seen, and takes
    these to be as many as those it has.
    """
    kept = df.select(*keep).schema.fields
    schema = StructType([*kept, StructField("n_words", LongType()), StructField("log_likelihood", DoubleType()),
                         StructField("_others", ArrayType(LongType()))])
    common, values, all_of_class = model.common, model.network.values, np.log(model.totals + 1)
    all_of_class[:COMMON] = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(values)
        for batch in batches:
            *columns, texts = batch.columns
            for first, data, offsets in words.blocks(texts):
                padded, place, found = word_classes(data, offsets, common)
                n, classes = len(offsets) - 1, padded[place]
                owner = np.repeat(np.arange(n), np.diff(found.before))
                total = np.bincount(owner, network.log_probability(padded, place) - all_of_class[classes], n).astype(float)
                other = classes >= COMMON
                starts = np.append(0, np.cumsum(other))[found.before].astype(np.int32)
                others = pa.ListArray.from_arrays(pa.array(starts), pa.array(found.hash[other].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, n) for c in columns), pa.array(np.diff(found.before)), pa.array(total), others], names=schema.names)

    # Row numbers hold only once they are stored.
    rows = df.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id())
    rows = tables.keep(rows, "class-scores")
    unseen = F.lit(-float(np.log(model.n_words + 1)))
    others = rows.select("_row", F.explode("_others").alias("word")).join(model.counts.hint("shuffle_hash"), "word", "left")
    within = others.groupBy("_row").agg(F.sum(F.coalesce(F.ln("n"), unseen)).alias("_within"))
    total = F.col("log_likelihood") + F.coalesce("_within", F.lit(0.0))
    return rows.join(within.hint("shuffle_hash"), "_row", "left").select(
        *(F.col(f"`{f.name}`") for f in kept), "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("per_word"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network learned from all of them."""
    documents = tables.read(spark, data_dir, "documents")
    return score(documents, train(documents), ["doc_id"])
