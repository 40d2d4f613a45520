"""Token alignment against whole-text encodings, and corpus-wide counts against plain Python."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from cadastra.llm.alignment import UnitAligner, align_tokens, coalesce, count_links


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_intervals_form_one_group_until_a_start_reaches_the_furthest_end():
    rng = np.random.default_rng(2)
    for _ in range(200):
        starts = rng.integers(0, 40, 12)
        ends = starts + rng.integers(1, 8, 12)
        order, group = coalesce(starts, ends, np.zeros(12, int))
        covered = np.zeros(50, bool)  # a group is a run of positions whose inner borders some interval crosses
        for s, e in zip(starts, ends):
            covered[s + 1 : e] = True
        expected = [int((~covered[: s + 1]).sum()) for s in starts[order]]
        assert [a == b for a, b in zip(group, group[1:])] == [a == b for a, b in zip(expected, expected[1:])]


def _aligned(aligner, text):
    """Groups of whole-text encodings, cut where both tokenizers end a token."""
    a = aligner.first.encode(" " + text, add_special_tokens=False).ids if text else []
    b = aligner.second.encode(text) if text else []
    joined = [b"".join(map(t.__getitem__, i)) for t, i in ((aligner.a_bytes, a), (aligner.b_bytes, b))]
    if not text or joined != [(" " + text).encode()] * 2:
        return []
    ends = [np.cumsum([len(t[i]) for i in ids]).tolist() for t, ids in ((aligner.a_bytes, a), (aligner.b_bytes, b))]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [tuple([i for i, e in zip(ids, end) if low < e <= high] for ids, end in zip((a, b), ends)) for low, high in zip([0, *cuts], cuts)]


def test_alignment_equals_whole_texts(spark, odd, vocabularies):
    rng = random.Random(1)
    letters = [*"ab1'! \t\n\r\x0b\x0c\x1c\x85\u2009\u3000\u200b\xdf\u1f600\xe9;){}\u2581\x00", "<|endoftext|>", "'s", "  ", "\n\n", "</s>", "<0x0A>", "the", "ing"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 25))) for _ in range(3000)]
    texts += ["the thing and the other thing"] * 300 + [r["text"] for r in odd.collect()]
    aligner = UnitAligner(*vocabularies)
    groups = [_aligned(aligner, t) for t in texts]
    links = [Counter((a, b) for x, y in g for a in x for b in y) for g in groups]
    totals = Counter(pair for link in links for pair in link)
    highest = defaultdict(int)
    for (a, _), n in totals.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    got = {r["doc_id"]: r for r in count_links(align_tokens(docs, *vocabularies)).collect()}
    assert len(got) == len(texts)
    for i, (g, link) in enumerate(zip(groups, links)):
        r = got[i]
        assert r["groups"] == ";".join("|".join(",".join(map(str, ids)) for ids in pair) for pair in g)
        assert (r["n_a"], r["n_b"], r["n_groups"]) == (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g))
        assert r["n_links"] == sum(link.values())
        assert r["count_sum"] == sum(n * totals[p] for p, n in link.items())
        assert r["n_best"] == sum(n for p, n in link.items() if totals[p] == highest[p[0]])


def test_alignment_of_odd_rows(odd, none, vocabularies):
    rows = count_links(align_tokens(odd.union(odd), *vocabularies)).collect()
    assert len(rows) == 2 * odd.count() and all(r["n_a"] == 0 for r in rows if r["doc_id"] in (3, 4))
    assert count_links(align_tokens(none, *vocabularies)).count() == 0
