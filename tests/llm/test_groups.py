"""Duplicates, repeats, leaks, search and audits against brute force on small rows."""

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cadastra.llm import repeats
from cadastra.llm.components import components
from cadastra.llm.fixity import archive_pages, damaged_records
from cadastra.llm.leaks import find_leaks
from cadastra.llm.near_duplicates import near_duplicates, super_minhash
from cadastra.llm.repeats import remove_repeats
from cadastra.llm.top_k import nearest_vectors
from tests.llm.conftest import ODD


def sentence(rng, words):
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(words))


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(5, i) for i in range(100, 140)] + [(7, 7), (60, 5)]
    expected = roots({n for link in links for n in link} - {7}, [link for link in links if link != (7, 7)])
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in expected.items() if n != r}


def test_signature_estimates_similarity():
    rng = np.random.default_rng(4)
    errors = []
    for _ in range(30):
        pool = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
        a, b = (super_minhash(pool[part], 128) for part in (slice(0, 250), slice(50, 300)))
        errors.append((a == b).mean() - 200 / 300)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.06


def test_near_duplicates_equal_brute_force(spark, odd, none):
    rng, texts = random.Random(8), {}
    for _ in range(12):
        base = sentence(rng, 60).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(60)] = "changed"
            texts[len(texts)] = " ".join(copy)
    sets = {d: {tuple(t.split()[i : i + 5]) for i in range(56)} for d, t in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == roots(texts, links)
    got = {r["doc_id"]: r for r in near_duplicates(odd).collect()}
    assert got[2]["component_id"] == 1 and not got[2]["kept"] and sum(r["kept"] for r in got.values()) == len(ODD) - 1
    assert got[3]["n_shingles"] == got[5]["n_shingles"] == 0 and got[6]["n_shingles"] == 1 and got[None]["component_id"] is None
    assert near_duplicates(none).count() == 0


def test_one_near_duplicate_stays_whatever_the_ids(spark):
    rng = random.Random(9)
    a, b, c, d = (sentence(rng, 30) for _ in range(4))
    rows = [(1, a), (1, a), (None, b), (None, b), (6, c), (5, c), (6, d), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (None, b), (5, c), (6, d), (7, None)], key=str)


def test_removed_repeats_equal_brute_force(spark, odd, none):
    rng = random.Random(3)
    parts = ["".join(rng.choice("ab") for _ in range(120)) for _ in range(5)] + ["ab" * 80, "a" * 130, "é" * 60]
    texts = {d: "".join(rng.choice(parts)[rng.randrange(40) :][: rng.randint(5, 120)] for _ in range(rng.randint(0, 5))) for d in range(80)}
    first: dict[bytes, int] = {}
    for d, t in texts.items():
        data = t.encode()
        for i in range(len(data) - 49):
            first.setdefault(data[i : i + 50], d)
    for r in remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        data = texts[r["doc_id"]].encode()
        gone = {k for i in range(len(data) - 49) if first[data[i : i + 50]] < r["doc_id"] for k in range(i, i + 50)}
        assert {k for s in r["removed"] for k in range(s["begin"], s["end"])} == gone
        assert bytes(r["kept"]) == bytes(b for k, b in enumerate(data) if k not in gone)
    assert remove_repeats(odd).count() == len(ODD) and remove_repeats(none).count() == 0


def test_repeats_around_a_common_phrase_do_not_meet_in_one_task(spark, monkeypatch):
    rng, covers = random.Random(4), repeats._covers
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))
    phrase = letters(45)
    texts = {d: letters(60) + phrase + letters(rng.choice((2, 60))) for d in range(1000)}

    def small_groups_only(least):
        def run(group):
            assert group.num_rows < 900
            return covers(least)(group)

        return run

    monkeypatch.setattr(repeats, "GROUP_ROWS", 400)
    monkeypatch.setattr(repeats, "_covers", small_groups_only)
    first, removed = {}, 0
    for d, t in texts.items():
        for i in range(len(t) - 49):
            first.setdefault(t[i : i + 50], d)
    for r in remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect():
        text = texts[r["doc_id"]]
        gone = {k for i in range(len(text) - 49) if first[text[i : i + 50]] < r["doc_id"] for k in range(i, i + 50)}
        assert {k for s in r["removed"] for k in range(s["begin"], s["end"])} == gone
        removed += len(gone)
    assert removed


def test_whole_copies_need_no_suffix_array(spark, monkeypatch):
    rng = random.Random(5)
    texts = [sentence(rng, 40) for _ in range(10)]

    def never(least):
        def run(group):
            raise AssertionError("surroundings that are always the same were compared")

        return run

    monkeypatch.setattr(repeats, "_covers", never)
    found = remove_repeats(spark.createDataFrame([(d, texts[d % 10]) for d in range(30)], "doc_id long, text string"))
    assert {r["doc_id"]: bytes(r["kept"]).decode() for r in found.collect()} == {d: texts[d] if d < 10 else "" for d in range(30)}


def test_repeats_shuffle_texts_once(spark, scratch):
    rng = random.Random(6)
    passage = sentence(rng, 20)
    docs = spark.createDataFrame([(d, sentence(rng, 20) + passage + sentence(rng, 20)) for d in range(30)], "doc_id long, text string")
    docs.write.parquet(f"{scratch}/texts")
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")  # as if the tables were large
    try:
        found = remove_repeats(spark.read.parquet(f"{scratch}/texts"))
        assert sum(len(r["removed"]) for r in found.collect()) == 29
        assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(broadcast, before)


def test_leaks_are_found_and_clean_documents_left(spark, odd, none):
    rng = random.Random(6)
    items = [(i, sentence(rng, n)) for i, n in enumerate((12, 20, 33, 48, 60, 90))] + [(6, None), (7, "")]
    texts = {100 + d: sentence(rng, rng.randint(30, 400)) for d in range(150)}
    for d, (item, text) in enumerate(items[:6]):
        around = texts[100 + 7 * d].split()
        texts[100 + 7 * d] = " ".join([*around[:17], text.upper(), *around[17:]])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(100 + 7 * d, d) for d in range(6)}
    assert find_leaks(odd, benchmark).count() == 0 and find_leaks(none, benchmark).count() == 0
    assert find_leaks(odd, benchmark.limit(0)).count() == 0


def test_copies_of_short_items_are_found_beside_common_passages(spark):
    rng = random.Random(12)
    words = sentence(rng, 3000).split()
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    common = [some(64) for _ in range(50)]
    items = [(i, some(5 + i % 8)) for i in range(60)]
    texts = [(1000 + d, common[d % 50]) for d in range(1000)] + [(3000 + d, some(200)) for d in range(300)]
    texts += [(i, " ".join([some(rng.randint(20, 60)), text, some(40)])) for i, text in items]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.where("overlap = 1").collect()} == {(i, i) for i, _ in items}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(9)
    vectors = [(i, rng.normal(0, 0.2, 16).tolist()) for i in range(700)] + [(700, [0.1] * 16), (800, [0.1] * 16)]
    broken = [(900, None), (901, []), (902, [None] * 16), (903, [float("nan")] * 16), (None, [0.1] * 16)]
    table = spark.createDataFrame(vectors + broken, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    ids, values = np.array([v[0] for v in vectors]), np.floor(1024 * np.array([v[1] for v in vectors])).astype(int)
    expected = set()
    for q in ids[ids % 100 == 0]:
        scores = values @ values[ids == q][0]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10]
        expected |= {(int(q), k + 1, int(ids[i]), int(scores[i])) for k, i in enumerate(best)}
    assert {tuple(r) for r in nearest_vectors(table, F.col("vec_id") % 100 == 0).collect()} == expected
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_audit_finds_made_up_damage(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", "x" * (i % 900)) for i in range(3000)] + [(5000, None, None)], "page_id long, url string, html string")
    records = archive_pages(pages)
    spoilt = F.when(F.col("page_id").isin(3, 1777), F.lit(b"made up")).otherwise(F.col("record"))
    replica = records.where("page_id <> 42").withColumn("record", spoilt)
    places = {r["page_id"]: (r["archive"], r["start"]) for r in records.collect()}
    found = {((r["archive"], r["start"]), r["state"]) for r in damaged_records(records, replica).collect()}
    assert found == {(places[3], "changed"), (places[1777], "changed"), (places[42], "missing")}
    assert damaged_records(records, records).count() == 0
    assert damaged_records(records.limit(0), records.limit(0)).count() == 0
