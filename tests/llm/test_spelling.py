"""Spelling variants among words made up for these tests, against plain Python."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadlens.llm import spelling


def one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts, times):
    near = {a: [b for b in counts if one_edit(a, b)] for a in counts}
    form = {}
    for word in counts:
        best = min(near[word], key=lambda b: (-counts[b], b), default=None)
        if best is not None and counts[best] >= times * counts[word]:
            form[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows)


@pytest.mark.parametrize("letters, length", [("ab", 7), ("abcé", 8), ("aü", 40)])
def test_forms_match_a_plain_version(spark, letters, length):
    draw = random.Random(length)
    words = []
    for _ in range(8):
        base = "".join(draw.choices(letters, k=length))
        for _ in range(25):
            k = draw.randrange(length)
            word = draw.choice([base, base[:k] + base[k + 1:], base[:k] + draw.choice(letters) + base[k:],
                                base[:k] + draw.choice(letters) + base[k + 1:]])
            words += [word] * draw.choice([1, 2, 3, 7, 20, 70])
    rows = spark.createDataFrame([(w, 1) for w in [*words, None, "", "a" * 3000, "a" * 3000, "a" * 2999]], "word string, n int").repartition(4)
    counts = {w: n for w, n in Counter([*words, *["a" * 3000] * 2]).items() if len(w) >= 7 and n >= 2}
    found = sorted(map(tuple, spelling.variant_forms(rows, times=3).collect()))
    assert found == expected(counts, 3)


def test_no_words(spark):
    assert spelling.variant_forms(spark.createDataFrame([], "word string")).count() == 0
    assert spelling.variant_forms(spark.createDataFrame([("aaaaaaa",)] * 2, "word string")).count() == 1


def test_letter_runs(spark):
    text = "It's ÉTÉ×naïve_Word1word 日本 Straße-ÿ"
    df = spark.createDataFrame([(text,), (None,)], "text string")
    found = df.select(F.transform(spelling.letter_runs("text", 3), spelling.lower_ascii).alias("r")).collect()
    lower = lambda word: re.sub("[A-Z]+", lambda m: m[0].lower(), word)
    assert found[0].r == [lower(w) for w in re.findall("[A-Za-zÀ-ÿ]{3,}", text)] and found[1].r is None
