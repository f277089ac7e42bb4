"""The training-data operators on small rows made up for these tests, against plain Python."""

import itertools
import json
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadlens.llm import (
    forced_boundaries, language, line_dedup, masked_lm, packing, quality_rules, similar_sets, token_files, token_ids,
    tool_links, vector_search, words,
)
from roadlens.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "one", "Éa ß, 'tis it's 12 <|endoftext|>!", "x  y  z\n\nq", "a b c a b c a b c", "word " * 3000]


def texts(spark, rows):
    """Documents with a column whose name an operator might use itself."""
    return spark.createDataFrame([(i, t, f"s{i % 3}", 7) for i, t in enumerate(rows)],
                                 "doc_id long, text string, source string, ids long").repartition(3)


def test_fragments_encode_as_the_library_does():
    parts = ["a", "e", "s", "'", "'s", " ", "  ", "\n", " ", "é", "É", "ß", "İ", "1", ",", "!?", "—", "<|endoftext|>", "日", "🙂", "qz", "The"]
    draw = random.Random(1)
    made = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 14))) for _ in range(3000)] + [x or "" for x in ODD]
    for kind, name in ((token_ids.WordEncoder, "word_bpe_49k.json"), (forced_boundaries.ByteEncoder, "byte_bpe_50k.json")):
        path = token_ids.tokenizer_file(name)
        with open(path, encoding="utf-8") as file:
            encoder = kind(file.read())
        found = []
        for _, data, offsets in words.blocks(pa.array(made), 5000):
            ids, starts = encoder.encode(data, offsets)
            found += [ids[a:b].tolist() for a, b in itertools.pairwise(starts)]
        assert found == [x.ids for x in Tokenizer.from_file(path).encode_batch(made, add_special_tokens=False)]


def test_decode_gives_the_text_back(spark):
    path = token_ids.tokenizer_file("byte_bpe_50k.json")
    found = forced_boundaries.decode(forced_boundaries.encode(texts(spark, ODD), "text", ["doc_id"], path), "ids", ["doc_id"], path)
    assert {r.doc_id: r.text for r in found.collect()} == {i: t or "" for i, t in enumerate(ODD)}


def test_token_files_hold_every_document_and_single_ones(spark, tmp_path):
    rows = texts(spark, ODD).repartitionByRange(3, "doc_id").sortWithinPartitions("doc_id")
    path = token_ids.tokenizer_file("word_bpe_49k.json")
    files = token_files.write(rows, str(tmp_path / "tokens"), ids="text", encode=token_ids.batch_encoder(path, end_id=2), file_bytes=20)
    library, start, want = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(ODD):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, ids))
        start += len(ids)
    read = lambda **only: sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read(files, **only).collect())
    assert read() == want
    assert read(only=[4, 99]) == [want[4]]
    damaged = files.first().path
    with open(damaged, "r+b") as file:
        file.seek(6)
        file.write(b"\xff\xff\xff")
    with pytest.raises(Exception):
        list(token_files.read_file(damaged))


def test_packing_fills_sequences_without_gaps(spark):
    draw = random.Random(2)
    lengths = [draw.choice([1, 2, 3, 5, 7, 7, 7, 10]) for _ in range(400)]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate([*lengths, None, 0, 11])], "doc_id long, length long").repartition(4)
    found = packing.pack(rows, 10).toPandas()
    assert found[found.doc_id >= 400].sequence_id.isna().all()
    found = found[found.doc_id < 400].sort_values(["sequence_id", "offset"])
    total = found.groupby("sequence_id").length.sum()
    assert total.max() <= 10 and len(found) == 400
    assert (found.groupby("sequence_id").length.cumsum() - found.length == found.offset).all()
    gaps = []
    for n in sorted(lengths, reverse=True):
        gap = min((g for g in gaps if g >= n), default=None)
        if gap is not None:
            gaps.remove(gap)
        gaps.append((gap or 10) - n)
    assert len(total) == len(gaps)
    assert packing.pack(rows.limit(0), 10).count() == 0


def test_largest_products_match_brute_force(spark):
    draw = np.random.default_rng(3)
    matrix = draw.integers(-3, 4, (300, 5))
    rows = [(i, v.astype(float).tolist()) for i, v in enumerate(matrix)]
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0]), (302, [float("nan")] * 5), (None, [1.0] * 5), (303, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_search.largest_products(df, F.col("vec_id") % 10 == 0, k=4, shard_rows=70, block_rows=9).collect()
    want = []
    for q in range(0, 300, 10):
        best = sorted((-int(matrix[q] @ matrix[i]), i) for i in range(300) if i != q)[:4]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want


def test_vectors_that_are_not_finite_take_no_part(spark, tmp_path):
    draw = np.random.default_rng(8)
    matrix = draw.normal(0, 1, (120, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)]
    odd = [float("nan"), float("inf"), float("-inf"), None]
    rows += [(200 + i, [1.0, x, 1.0, 1.0]) for i, x in enumerate(odd)] + [(250, [float("nan")] * 4), (300, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    steps, want = np.floor(256 * matrix).astype(int), []
    for q in range(0, 120, 50):
        best = sorted((-int(steps[q] @ steps[i]), i) for i in range(120) if i != q)[:5]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, vector_search.embedding_neighbours(spark, str(tmp_path)).collect())) == want


def test_quality_measurements_and_policies(spark):
    draw = random.Random(4)
    rows = ODD + [" ".join(draw.choice("abcd") for _ in range(draw.randint(0, 60))) for _ in range(60)] + ["x y\n x\nx y\n\nx y"]
    found = {r.doc_id: r for r in quality_rules.ledger(texts(spark, rows)).collect()}
    for i, text in enumerate(rows):
        w, covered = WORD.findall(text or ""), set()
        windows = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        for k, window in enumerate(windows):
            if len(text or "") < 1000 and windows.count(window) > 1:
                covered |= {k, k + 1, k + 2}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (found[i].n_words, found[i].word_chars, found[i].n_dup_lines) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        assert found[i].n_repeat_words == (len(covered) if len(text or "") < 1000 else 3000)
        assert bool(found[i].failed & 1) == (len(w) < 50)
    report = {r.rule: r for r in quality_rules.ablation(quality_rules.ledger(texts(spark, rows)), "base").collect()}
    assert report["few_words"].n_failed == sum(r.failed & 1 for r in found.values())


def test_shared_lines_go_but_for_their_first_place(spark):
    rows = [None, "", *(f"own line number {i}\nall rights are reserved\n\nof" for i in range(6))]
    found = {r.doc_id: r for r in line_dedup.remove_shared_lines(texts(spark, rows), min_sites=3).collect()}
    assert found[0].text is None and found[1].text == "" and found[2].text == rows[2]
    assert all(found[i].text == f"own line number {i - 2}\n" and found[i].n_removed_lines == 2 for i in range(3, 8))


def test_shared_lines_match_a_plain_count_of_sites(spark):
    draw = random.Random(11)
    choices = ["menu", "menu\t", " menu", "of\r", "of", "all rights", "", " \t", *(f"line {i}" for i in range(12))]
    rows = [(i, "\n".join(draw.choices(choices, k=draw.randint(0, 8))), draw.choice([None, *"abcdef"])) for i in range(80)]
    rows += rows[:3]  # repeated rows count as one document
    sites = defaultdict(set)
    for _, text, site in rows:
        for line in text.split("\n"):
            sites[line.strip()] |= {site} - {None}
    seen, want = set(), {}
    for i, text, _ in sorted(rows[:80]):
        stay = []
        for line in text.split("\n"):
            if not line.strip() or len(sites[line.strip()]) < 5 or line.strip() not in seen:
                stay.append(line)
            seen.add(line.strip())
        want[i] = "\n".join(stay)
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    found = line_dedup.remove_shared_lines(df, min_sites=5).collect()
    assert len(found) == 83 and all(r.text == want[r.doc_id] for r in found)


def test_components_and_similar_groups_match_brute_force(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 32), (30, 32)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(i, 0) for i in range(21)} | {(i, 30) for i in (30, 31, 32)}
    draw = random.Random(5)
    base = [[str(draw.randint(0, 999)) for _ in range(80)] for _ in range(4)]
    rows = [None, "", "Two words", "two WORDS"]
    for _ in range(60):
        copy = list(draw.choice(base))
        for _ in range(draw.randint(0, 3)):
            copy[draw.randrange(80)] = "new"
        rows.append(" ".join(copy))
    sets = [{tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if (w := (t or "").lower().split()) else set() for t in rows]
    least = list(range(len(rows)))
    for _ in rows:
        for i, j in itertools.combinations(range(len(rows)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                least[i] = least[j] = min(least[i], least[j])
    found = similar_sets.similar_groups(texts(spark, rows), width=3, percent=90, bands=48, rows=10).collect()
    assert sorted(map(tuple, found)) == [(i, len(s), least[i]) for i, s in enumerate(sets)]


def test_a_large_group_is_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "BLOCK_ROWS", 8)
    rows = [" ".join([*map(str, range(100)), f"end{i}"]) for i in range(50)]
    found = similar_sets.similar_groups(texts(spark, rows), width=3, percent=90, bands=48, rows=10)
    assert {r.component_id for r in found.collect()} == {0}


def test_language_of_words_in_a_mixed_text(spark):
    draw = random.Random(6)
    syllables = {"aa": ["tho", "wer", "ing", "ed"], "bb": ["zung", "kei", "sch", "ü"]}
    say = lambda lang, n: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(n))
    known = [(i, say(lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 30)]
    model = language.train(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    rows = [say("aa", 30) + ". " + say("bb", 12), "", None, "12 !?", say("bb", 5)]
    found = {r.doc_id: r for r in language.label(texts(spark, rows), model, ["doc_id"]).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["aa", "und", "und", "und", "bb"]
    assert [tuple(r) for r in found[0].runs] == [("aa", 30), ("bb", 12)]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_masked_network_prefers_the_order_it_has_seen(spark):
    draw = random.Random(7)
    rows = [" ".join(["ka lo mi nu"] * 40) for _ in range(200)]
    model = masked_lm.train(texts(spark, rows))
    shuffled = rows[0].split()
    draw.shuffle(shuffled)
    found = {r.doc_id: r for r in masked_lm.score(texts(spark, [rows[0], " ".join(shuffled), None, ""]), model, ["doc_id"]).collect()}
    assert found[0].per_word > found[1].per_word and found[0].n_words == 160
    assert found[2].n_words == 0 and found[3].per_word is None


def test_the_network_learns_from_every_word(spark):
    for text in ("ka", "lo", "mi"):
        assert (masked_lm.train(texts(spark, [text])).network.values != masked_lm.Network().values).any()


def test_each_word_has_a_probability_of_its_own(spark):
    """All three words in question are made up, and end alike."""
    usual = ["".join(x) for x in itertools.product("abcdefgh", repeat=3)]
    model = masked_lm.train(texts(spark, [" ".join(usual)] * 9 + ["aaa aab seldomka aac"] * 3 + ["aaa aab oncerka aac"]))
    rows = [f"aaa aab {word} aac" for word in ("seldomka", "oncerka", "neverka")]
    found = {r.doc_id: r.log_likelihood for r in masked_lm.score(texts(spark, rows), model, ["doc_id"]).collect()}
    assert found[0] - found[1] == pytest.approx(np.log(3)) and found[1] > found[2]


def test_tool_calls_are_linked_ordered_and_validated(spark):
    calls = spark.createDataFrame([
        (1, 1, "b", "add", '{"y": {"$result": "a"}, "x": 1}'), (1, 1, "a", "add", '{"x":2}'), (1, 1, "a", "add", '{"x":2}'),
        (1, 1, "c", "add", '{"x": {"$result": "d"}}'), (1, 1, "d", "add", '{"x": {"$result": "c"}}'),
        (1, 2, "e", "add", '{"x": "2", "z": 1}'), (1, 2, "f", "sub", "{}"), (1, 2, "g", "add", "{"), (None, 1, "h", "add", "{}"),
    ], "conv_id long, turn long, call_id string, tool string, arguments string")
    results = spark.createDataFrame([(1, 2, c, "ok") for c in "abcdefg"] + [(1, 3, "q", "lost")],
                                    "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "number", False)],
                                    "tool string, parameter string, type string, required boolean")
    found = {r.call_id: r for r in tool_links.format_tool_calls(calls, results, schemas).collect()}
    assert (found["a"].step, found["a"].errors, found["a"].n_repeats) == (0, [], 1)
    assert (found["b"].step, found["b"].errors) == (1, [])
    assert found["b"].json == '{"arguments":{"x":1,"y":{"$result":"a"}},"id":"b","name":"add","result":"ok"}'
    assert found["c"].step is None and found["d"].errors == ["calls wait for each other"]
    assert found["e"].errors == ["unknown parameter z", "wrong type of x"]
    assert found["f"].errors == ["unknown tool"] and found["g"].errors == ["arguments are not a JSON object"]
    assert found["q"].errors == ["result without a call"] and len(found) == 8


def test_calls_follow_those_they_use_across_turns(spark):
    draw = random.Random(12)
    calls = [(conv, draw.randint(1, 3), f"c{i}") for conv in range(6) for i in range(12)]
    uses = {(conv, call): draw.sample([f"c{i}" for i in range(13)], draw.choice([0, 1, 1, 2])) for conv, _, call in calls}
    turn = {(conv, call): n for conv, n, call in calls}
    want = {}
    for key in turn:  # a plain topological order of each turn, made by removing what waits for nothing
        used = [(key[0], u) for u in uses[key]]
        want[key] = [None, any(turn.get(u, 0) > turn[key] for u in used), any(u not in turn for u in used)]
    waiting, step = dict.fromkeys(turn), 0
    while ready := [k for k in waiting if not any((k[0], u) in waiting and turn[k[0], u] == turn[k] for u in uses[k])]:
        for k in ready:
            want[k][0] = step
            del waiting[k]
        step += 1
    rows = [(conv, n, call, "t", json.dumps([{"$result": u} for u in uses[conv, call]])) for conv, n, call in calls]
    linked = spark.createDataFrame(rows, "conv_id long, turn long, call_id string, tool string, arguments string")
    found = {(r.conv_id, r.call_id): [r.step, r.uses_later, r.uses_unknown] for r in tool_links.put_in_order(linked).collect()}
    assert found == want and any(v[0] is None for v in want.values()) and any(v[0] == 2 for v in want.values())


def test_columns_named_as_working_columns_stay(spark):
    names = ["_id", "_text_hash", "_gone", "_split", "_left", "_Length", "_part", "_words", "_lines", "_found", "_removed", "failed", "_row"]
    rows = [(i, f"own line {i}\nshared by all", f"site{i}", 13, *range(len(names))) for i in range(12)]
    df = spark.createDataFrame(rows, f"doc_id long, text string, source string, n_chars long, {', '.join(f'{n} int' for n in names)}")
    for made in (line_dedup.remove_shared_lines(df), packing.pack(df, 20, length="n_chars"), quality_rules.measure(df)):
        assert {tuple(r) for r in made.select(names).collect()} == {tuple(range(len(names)))} and made.count() == 12
    stage = corpus_pipeline.own_lines(spark, df, "")
    assert stage.columns == df.columns and {tuple(r) for r in stage.select(names).collect()} == {tuple(range(len(names)))}
    assert packing.pack(df, 20, length="_part").where("offset IS NULL").count() == 0
