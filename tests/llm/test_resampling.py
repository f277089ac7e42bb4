"""Importance resampling on rows made up for these tests, against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from roadlens.llm import places, resampling
from pyspark.sql import functions as F


def plain(text, longest, buckets):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(run.encode()) % buckets for run in runs]


def expected(rows, target, percent, least_words, longest, buckets):
    made = [(i, *plain(text, longest, buckets)) for i, text in rows]
    here = Counter(b for _, _, found in made for b in found)
    there = Counter(b for text in target for b in plain(text, longest, buckets)[1])
    n_here, n_there = sum(here.values()) + buckets, sum(there.values()) + buckets
    gain = [math.floor(1000 * math.log((there[b] + 1) * n_here / ((here[b] + 1) * n_there))) for b in range(buckets)]
    scored = []
    for i, n_words, found in made:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        noise = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        scored.append((i, len(found), weight, None if i is None else weight + math.floor(-1000 * math.log(-math.log(noise))), n_words))
    order = sorted((r for r in scored if r[4] >= least_words and r[0] is not None), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: place for place, r in enumerate(order[:len(order) * percent // 100], 1)}
    return sorted(((*r[:4], rank.get(r[0])) for r in scored), key=str)


def test_draw_matches_a_plain_version(spark):
    draw = random.Random(1)
    word = lambda: draw.choice(["the", "The", "Éa", "éA", "日本", "x1", "wood", "river", "sand"])
    rows = [(i, draw.choice([" ", ", ", "\n"]).join(word() for _ in range(draw.randint(0, 30)))) for i in range(200)]
    rows += [(200, None), (201, ""), (202, " .,\t"), (None, "the " * 30), (203, "river " * 40_000)]
    target = ["the river, THE wood", None, ""]
    docs = spark.createDataFrame([(i, t, "kept", 3) for i, t in rows], "doc_id long, text string, weight string, _place int").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    for longest, percent in ((1, 10), (3, 50)):
        found = resampling.resample(docs, wanted, percent=percent, least_words=5, longest=longest, buckets=64)
        assert sorted(map(tuple, found.collect()), key=str) == expected(rows, target, percent, 5, longest, 64)


def test_empty_tables_and_repeated_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).count() == 0
    twice = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "d e f")], "doc_id long, text string")
    found = resampling.resample(twice, none, percent=100, least_words=3).collect()
    assert sorted(r.rank for r in found) == [1, 2, 3] and len({r.score for r in found if r.doc_id == 1}) == 1


def test_running_totals_follow_the_order(spark):
    draw = random.Random(2)
    values = [(draw.randint(0, 9), i) for i in range(500)]
    rows = places.in_order(spark.createDataFrame(values, "a long, b long").repartition(7), F.desc("a"), "b")
    found = places.total_before(rows, F.col("a"), "before").orderBy("before", F.desc("a"), "b").collect()
    total = 0
    for (a, b), row in zip(sorted(values, key=lambda v: (-v[0], v[1])), found, strict=True):
        assert (row.a, row.before) == (a, total)
        total += a
