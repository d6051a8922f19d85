"""Near duplicates, decontamination, mixing, sharding, personal data and the pipeline on small rows."""

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from ledgerlake.llm import components, decontamination, mixing, personal_data, sharding, simhash, vector_dedup


def groups_of(nodes, links):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (3, 2), (200, 201)]
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == groups_of({n for x in links for n in x}, links)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("bucket", [256, 4])
def test_no_near_pair_of_fingerprints_is_lost(spark, bucket):
    pick = random.Random(bucket)
    prints = {pick.getrandbits(64) for _ in range(50)} | {0}
    for start in list(prints)[:20]:
        for _ in range(8):  # chains and clusters of near fingerprints
            start ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4)))
            prints.add(start)
    links = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    found = simhash.near_links(spark.createDataFrame([(v,) for v in signed.values()], "fp long"), bucket=bucket).collect()
    back = {v: k for k, v in signed.items()}
    assert groups_of(prints, links) == groups_of(prints, [(back[r.a], back[r.b]) for r in found])


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text, 1), (3, text, 2), (3, text, 2), (9, "other words entirely here", 3), (None, text, 4), (7, None, 5), (8, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    got = simhash.keep_one_of_each_group(docs)
    assert got.columns == docs.columns
    assert sorted(r.doc_id for r in got.collect()) == [3, 7, 9]


def test_benchmark_passages(spark):
    words = [f"w{i}" for i in range(40)]
    items = [("a", " ".join(words[:20])), ("b", "Solo-item!"), ("a", " ".join(words[:20])), (None, "unnamed thing"), ("e", None), ("f", "")]
    docs = [(1, "x " + ", ".join(words[2:17]).upper() + " y"), (2, " ".join(words[:12])), (3, "a solo item here"),
            (4, None), (5, ""), (6, "UNNAMED thing"), (7, " ".join(["pad"] * 300 + words[:13]))]
    frame = spark.createDataFrame(docs, "overlap long, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = {r.overlap: r.o for r in decontamination.benchmark_overlap(frame, bench, name="o").collect()}
    assert {k: (o.n_words, o.n_hit, o["items"], o.longest, o.contaminated) for k, o in got.items()} == {
        1: (17, 15, ["a"], 15, True), 2: (12, 0, [], 0, False), 3: (4, 2, ["b"], 2, True), 4: (0, 0, [], 0, False),
        5: (0, 0, [], 0, False), 6: (2, 2, [], 2, True), 7: (313, 13, ["a"], 13, False)}
    assert decontamination.remove_contaminated(frame, bench).count() == 4
    assert decontamination.remove_contaminated(frame, bench.where("false")).count() == 7


def test_benchmark_in_blocks_gives_the_same(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    items = spark.createDataFrame([(i, " ".join(words[i : i + 15])) for i in range(0, 45, 5)], "item_id int, text string")
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[20:36]))], "doc_id int, text string")
    whole = decontamination.benchmark_overlap(docs, items).collect()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 250)
    parts = decontamination.benchmark_overlap(docs, items).collect()
    assert [r.overlap[:3] for r in whole] == [r.overlap[:3] for r in parts]


def test_mixing_reads_small_sources_more_often(spark):
    rows = [(i, "big" if i < 800 else None if i < 900 else "small", "one two three") for i in range(1000)] + [(1000, "none", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.mix_sources(docs, max_repeats=2).collect()
    by = {s: [r for r in got if r.source == s] for s in ("big", None, "small", "none")}
    assert len(by["big"]) == 800 and len(by["none"]) == 1 and {r.doc_id for r in got} == set(range(1001))
    assert len(by[None]) == len(by["small"]) == 200
    assert abs(sum(r.block < 500 for r in by["small"]) - 100) < 20
    totals = spark.createDataFrame([(800,), (100,), (100,)], "tokens long")
    assert mixing.fit_exponent(totals, 100, target_entropy=1.2) > mixing.fit_exponent(totals, 100, target_entropy=1.5) > 0
    assert mixing.mix_sources(docs.where("false")).count() == 0


def test_a_new_shard_only_takes(spark):
    rows = spark.createDataFrame([(i,) for i in [*range(4000), 7, None, None]], "k long")
    four = sharding.assign_shards(rows, "k", [1, 1, 1, 2])
    got = sharding.assign_shards(four, "k", [1, 1, 1, 2, 1], "grown").collect()
    assert all(r.grown in (r.shard, 4) for r in got)
    sizes = np.bincount([r.shard for r in got])
    assert np.allclose(sizes / len(got), [0.2, 0.2, 0.2, 0.4], atol=0.03)
    slots = sharding.number_within(four, "shard", ["k"]).collect()
    for shard in range(4):
        assert sorted(r.slot for r in slots if r.shard == shard) == list(range(sizes[shard]))


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    texts = ["é😀 x@y.zz or a@b.c..d@e.f", "10.0.0.1 256.1.1.1", "4111 1111 1111 1111 and 4111111111111112", "call +1 (073) 555-8658 now",
             None, "", 'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"', "a@b" + ".c" * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "base long, text string")
    got = {r.base: r for r in personal_data.find_personal_data(docs, base="strict").collect()}
    spans = {k: [tuple(s) for s in r.strict] for k, r in got.items()}
    assert spans == {0: [("email", 3, 9), ("email", 13, 18), ("email", 18, 25)], 1: [("ip", 0, 8)], 2: [("card", 0, 19)],
                     3: [("phone", 5, 22)], 4: [], 5: [], 6: [], 7: [("email", 0, 40003)]}
    assert [tuple(s) for s in got[6].spans] == [("secret", 9, 49)]
    assert all({*map(tuple, r.strict)} <= {*map(tuple, r.spans)} for r in got.values())


def test_near_vectors_are_counted_and_grouped(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    random_ = np.random.default_rng(4)
    centres = random_.normal(size=(6, 32))
    rows = [(i, (centres[i % 6] + random_.normal(size=32) * 0.1 * (i % 3)).tolist(), i % 2) for i in range(240)]
    rows += [(300, None, 1), (301, [0.0] * 32, 1), (302, [float("nan")] * 32, 1), (303, rows[0][1], None), (304, [1.0, None], 0)]
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows[:240]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(240)[:, None] % 2 == np.arange(240) % 2)
    assert [got[i].n_links for i in range(240)] == (near.sum(axis=1) - 1).tolist()
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(near), strict=True)]
    assert {i: got[i].component_id for i in range(240)} == groups_of(range(240), links)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(300, 305))


def test_a_corpus_without_languages_stays(spark):
    rows = [(1, "some words", None), (2, "日本", None), (3, None, None), (4, "", None), (5, "12 !?", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_languages(spark, docs, "").collect()} == {1, 2}


def test_pipeline_on_odd_rows(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(os.path.join(source, "documents.parquet"))
    got = corpus_pipeline.run(spark, source)
    assert got.columns == [*docs.columns, "shard"] and 0 < got.select("doc_id").distinct().count() <= docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), source).count() == 0
