"""Language of every word by a linear-chain conditional random field.

A word speaks for a language by the letter groups in it, among them those at
its beginning and end, and by a lexicon of each language's common words.
Learned transitions tie neighbouring words together, so that a text may switch
language in the middle.  Forward-backward gives each word's probabilities; a
text's language is the one with the largest expected share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from roadlens.llm import tables, words

#: Slots of the table of letter-group weights.
SLOTS = 1 << 15

#: The language of a text without letters.
UNKNOWN = "und"

#: Expected number of labelled texts that the model learns from, for each language.
TEXTS_PER_LANGUAGE = 150

#: Common words of each language in the lexicon.
LEXICON = 500

#: Words in a row that training takes from one text before it switches to another.
RUN = 16


@dataclass
class Features:
    """Letter groups and lexicon entry of each word of a block."""

    groups: np.ndarray  # two slots for each byte of a word
    first: np.ndarray  # each word's first group
    word: np.ndarray  # hash of each word
    before: np.ndarray  # words before each text


def features(data: np.ndarray, offsets: np.ndarray) -> Features:
    """Groups of three and four bytes around each byte, with 0 beyond the word's ends."""
    data = words.LOWER[data]
    inside = words.LETTERS[data]
    found = words.split(data, offsets, inside)
    x = np.zeros(len(data) + 3, np.uint32)
    x[1:-2] = np.where(inside, data, 0)
    left, middle, right, second = x[:-3].copy(), x[1:-2], x[2:-1].copy(), x[3:].copy()
    left[offsets[:-1][offsets[:-1] < len(data)]] = 0
    ends = offsets[1:][offsets[1:] > 0]
    right[ends - 1] = 0
    second[ends - 1] = 0
    second[ends[ends > 1] - 2] = 0
    second[right == 0] = 0
    three = (left << np.uint32(16) | middle << np.uint32(8) | right) * np.uint32(2654435761)
    four = (three ^ (second + np.uint32(1)) * np.uint32(40503)) * np.uint32(2246822519)
    groups = np.stack([three, four], 1)[inside] >> np.uint32(32 - SLOTS.bit_length() + 1)
    size = found.end - found.start
    return Features(groups.astype(np.int32).ravel(), 2 * (np.cumsum(size) - size), found.hash, found.before)


@dataclass
class Model:
    """``weights[slot, k]``, ``lexicon`` (sorted hashes) with ``common[entry, k]``, and ``transitions[k, l]``."""

    languages: list[str]
    weights: np.ndarray
    lexicon: np.ndarray
    common: np.ndarray
    transitions: np.ndarray

    def entries(self, word: np.ndarray) -> np.ndarray:
        """Lexicon entry of each word; the last stands for all other words."""
        at = np.minimum(np.searchsorted(self.lexicon, word), len(self.lexicon) - 1)
        return np.where(self.lexicon[at] == word, at, len(self.lexicon))

    def emissions(self, found: Features) -> np.ndarray:
        """How well each language fits each word, as positive factors."""
        score = self.common[self.entries(found.word)]
        if len(found.first):
            score = score + np.stack([np.add.reduceat(w[found.groups], found.first) for w in self.weights.T], 1)
        return np.exp(np.maximum(score - score.max(1, keepdims=True), -40.0))

    def word_languages(self, found: Features) -> np.ndarray:
        """Each word's probability of each language, given its whole text."""
        emission = self.emissions(found)
        ahead, behind = both_ways(emission, found.before, np.exp(self.transitions))
        joint = ahead * behind / emission
        return joint / joint.sum(1, keepdims=True)


def chain(emission: np.ndarray, begins: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Forward vectors, scaled to sum 1, of all chains laid end to end.

    A step multiplies the vector by a matrix, and a chain's first step forgets
    what precedes it, so the whole is one product of matrices.  It is taken in
    columns of equal length: first each column's own product, then the vector
    with which each column begins, then the vectors inside all columns at once.
    """
    n, k = emission.shape
    length = max(1, int(np.sqrt(n)))
    columns = -(-n // length)
    steps = np.ones((columns * length, k))
    steps[:n] = emission
    steps = steps.reshape(columns, length, k)
    first = np.zeros(columns * length, bool)
    first[begins] = True
    first = first.reshape(columns, length)
    product = np.broadcast_to(np.eye(k), (columns, k, k))
    for t in range(length):
        moved = product @ transitions
        moved = np.where(first[:, t, None, None], product.sum(2, keepdims=True), moved)
        product = moved * steps[:, t, None, :]
        product = product / product.sum((1, 2), keepdims=True)
    vector = np.full((columns, k), 1 / k)
    for c in range(1, columns):
        entering = vector[c - 1] @ product[c - 1]
        vector[c] = entering / entering.sum()
    out = np.empty_like(steps)
    for t in range(length):
        vector = np.where(first[:, t, None], 1.0, vector @ transitions) * steps[:, t]
        vector = vector / vector.sum(1, keepdims=True)
        out[:, t] = vector
    return out.reshape(-1, k)[:n]


def both_ways(emission: np.ndarray, before: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward vectors of every word, each with the word's own emission."""
    n = len(emission)
    if not n:
        return emission, emission
    begins, ends = before[:-1][before[:-1] < n], before[1:][before[1:] > 0]
    return chain(emission, begins, transitions), chain(emission[::-1], n - ends, transitions.T)[::-1]


def fit(texts: list[str], languages: list[str], passes: int = 12, seed: int = 7) -> Model:
    """Learn from whole texts in one known language each.

    Texts in one language show no switches.  So training lays runs of their
    words in random order, as code-switched texts, and climbs the likelihood of
    the right languages given the words.
    """
    names = sorted(set(languages))
    label = np.array([names.index(x) for x in languages])
    parts = [features(data, offsets) for _, data, offsets in words.blocks(pa.array(texts, pa.string()), 1 << 40)]
    found = parts[0]
    k, n = len(names), len(found.first)
    truth = np.repeat(label, np.diff(found.before))
    lexicon = []
    for i in range(k):
        value, count = np.unique(found.word[truth == i], return_counts=True)
        lexicon.append(value[np.argsort(-count, kind="stable")[:LEXICON]])
    lexicon = np.unique(np.concatenate([*lexicon, np.zeros(1, np.uint64)]))
    model = Model(names, np.zeros((SLOTS, k)), lexicon, np.zeros((len(lexicon) + 1, k)), np.zeros((k, k)))
    if k == 1 or not n:
        return model
    random = np.random.default_rng(seed)
    size = np.diff(np.append(found.first, len(found.groups)))
    squares = [np.full_like(x, 1e-2) for x in (model.weights, model.common, model.transitions)]
    for _ in range(passes):
        runs = np.arange(0, n, RUN)
        random.shuffle(runs)
        order = (runs[:, None] + np.arange(RUN)).ravel()
        order = order[order < n]
        for chosen in np.array_split(order, max(1, n // 40_000)):
            taken = size[chosen]
            first = np.cumsum(taken) - taken
            groups = found.groups[np.repeat(found.first[chosen] - first, taken) + np.arange(taken.sum())]
            before = np.append(np.arange(0, len(chosen), 8 * RUN), len(chosen))
            part = Features(groups, first, found.word[chosen], before)
            emission, moves = model.emissions(part), np.exp(model.transitions)
            ahead, behind = both_ways(emission, before, moves)
            joint = ahead * behind / emission
            wrong = -joint / joint.sum(1, keepdims=True)
            wrong[np.arange(len(chosen)), truth[chosen]] += 1
            inner = np.ones(len(chosen), bool)
            inner[before[:-1]] = False
            to = np.flatnonzero(inner)
            pair = ((ahead[to - 1] @ moves) * behind[to]).sum(1, keepdims=True)
            expected = moves * ((ahead[to - 1] / pair).T @ behind[to])
            seen = np.bincount(truth[chosen[to - 1]] * k + truth[chosen[to]], minlength=k * k).reshape(k, k)
            entry = model.entries(part.word)
            slopes = (
                np.stack([np.bincount(groups, np.repeat(w, taken), SLOTS) for w in wrong.T], 1),
                np.stack([np.bincount(entry, w, len(model.common)) for w in wrong.T], 1),
                seen - expected,
            )
            for value, square, slope in zip((model.weights, model.common, model.transitions), squares, slopes):
                slope = slope / len(chosen) - 1e-6 * value
                square += slope**2
                value += 0.5 * slope / np.sqrt(square)
    model.weights = model.weights.astype(np.float32)
    return model


def train(df: DataFrame, text: str = "text", lang: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model | None:
    """Fit on a sample of about ``texts_per_language`` whole texts of each language; None without labelled texts.

    The hash of a text decides whether it is in the sample.  Only this sample
    and one count for each language reach the driver.
    """
    known = df.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))])[F.col("lang")]
    draw = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1 << 20)) / float(1 << 20)
    sample = known.where(draw < share).dropDuplicates(["text"]).orderBy("lang", "text").collect()
    return fit([r["text"] for r in sample], [r["lang"] for r in sample]) if sample else None


def label(df: DataFrame, model: Model | None, keep: list[str | Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred``, ``score`` and ``runs``.

    ``score`` is the expected share of words in that language.  ``runs`` lists
    the language of each stretch of words with its number of words, so it shows
    where a text switches.  A text that is null or has no letter is ``und``
    with score 0 and no runs, as is every text without a model.
    """
    run_type = StructType([StructField("lang", StringType()), StructField("n_words", IntegerType())])
    schema = StructType([*df.select(*keep).schema.fields, StructField("lang_pred", StringType()),
                         StructField("score", DoubleType()), StructField("runs", ArrayType(run_type))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*(model.languages if model else []), UNKNOWN])
        for batch in batches:
            *columns, texts = batch.columns
            for first, data, offsets in words.blocks(texts):
                n = len(offsets) - 1
                best, score, starts = np.full(n, len(names) - 1), np.zeros(n), np.zeros(n + 1, np.int32)
                stretch_lang, stretch_words = np.zeros(0, int), np.zeros(0, np.int32)
                found = features(data, offsets)
                if model and len(found.first):
                    share = model.word_languages(found)
                    total = np.concatenate([np.zeros((1, share.shape[1])), np.cumsum(share, 0)])
                    total = np.diff(total[found.before], axis=0)
                    n_words = np.diff(found.before)
                    lettered = (n_words > 0) & has_letter(data, offsets)
                    best = np.where(lettered, total.argmax(1), best)
                    score = np.where(lettered, np.clip(total.max(1) / np.maximum(n_words, 1), 0, 1), 0)
                    word_lang = share.argmax(1)
                    begins = np.ones(len(word_lang), bool)
                    begins[1:] = word_lang[1:] != word_lang[:-1]
                    begins[found.before[:-1][n_words > 0]] = True
                    begins &= np.repeat(lettered, n_words)
                    at = np.flatnonzero(begins)
                    text_end = found.before[1:][np.searchsorted(found.before, at, "right") - 1]
                    stretch_words = (np.minimum(np.append(at[1:], len(word_lang)), text_end) - at).astype(np.int32)
                    stretch_lang = word_lang[at]
                    starts = np.searchsorted(at, found.before).astype(np.int32)
                stretches = pa.StructArray.from_arrays([names.take(pa.array(stretch_lang)), pa.array(stretch_words)],
                                                       names=["lang", "n_words"])
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(first, n) for c in columns), names.take(pa.array(best)), pa.array(score),
                     pa.ListArray.from_arrays(pa.array(starts), stretches)], names=schema.names)

    return df.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)


def has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts of a block have a letter; only those without an ASCII letter are read as characters."""
    count = np.concatenate([[0], np.cumsum(words.LETTERS[data] & (data < 128))])
    found = np.diff(count[offsets]) > 0
    for i in np.flatnonzero(~found & (np.diff(offsets) > 0)).tolist():
        found[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode(errors="replace")))
    return found


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text."""
    documents = tables.read(spark, data_dir, "documents")
    model = train(documents.where(~held_out()))
    return label(documents, model, ["doc_id", held_out().alias("held_out")])
