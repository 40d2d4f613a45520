"""Merkle proofs against trees built level by level in plain Python."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cadastra.llm import jobs
from cadastra.llm.manifest import fold, leaf_digest, prove


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(level, proofs):
    """The root over ``level``; ``proofs`` gets every leaf's siblings."""
    below = [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    proofs[leaf] += "".join(level[j] for j in run if j != i)
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        level = [_digest(*(level[i] for i in run)) for run in runs]
    return level[0]


def _manifest(rows):
    """What every (lang, doc_id) should get, by building the trees level by level."""
    groups, found = defaultdict(list), {}
    for doc_id, lang, leaf in sorted(rows, key=lambda r: r[0]):
        groups[lang].append((doc_id, leaf))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    roots, proofs = [], {}
    for name in names:
        proofs[name] = defaultdict(str)
        roots.append(_tree([leaf for _, leaf in groups[name]], proofs[name]))
    above = defaultdict(str)
    root = _tree(roots, above)
    for at, name in enumerate(names):
        for i, (doc_id, leaf) in enumerate(groups[name]):
            found[doc_id] = (leaf, roots[at], root, _digest(proofs[name][i] + above[at]))
    return found


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 2, None: 1}, {"a": 700, "b": 1, "\xe9": 33, None: 5, "": 256}])
def test_proofs_equal_trees_built_level_by_level(spark, sizes):
    rng = random.Random(4)
    ids = rng.sample(range(-5000, 5000), sum(sizes.values()))
    rows = [(ids.pop(), lang, _digest(str(n), str(lang))) for lang, size in sizes.items() for n in range(size)]
    proofs = prove(spark.createDataFrame(rows, "doc_id long, lang string, leaf string").repartition(5), "lang", "doc_id")
    beside = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    got = proofs.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256), fold(F.col("leaf"), F.col("path")).alias("folded")).collect()
    assert all(r["folded"] == r["root"] for r in got)
    assert {r["doc_id"]: tuple(r)[1:5] for r in got} == _manifest(rows) and len(got) == len(rows)


def test_leaves_tell_nulls_lengths_and_columns_apart(spark):
    row = spark.range(1).select(leaf_digest(F.lit(12), F.lit(None), F.lit("\xe9"), F.lit("")).alias("d")).first()
    assert row["d"] == _digest("2:12", "-", "2:\xe9", "0:")


def test_manifest_of_odd_rows(spark, odd, none):
    rows = odd.union(odd).select("doc_id", F.col("n").alias("lang"), leaf_digest(F.col("text")).alias("leaf"))
    proofs = prove(rows, "lang", "doc_id")
    assert proofs.where(fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 2 * odd.count()
    assert prove(rows.limit(0), "lang", "doc_id").count() == 0


def test_changed_documents_fail_their_proof(spark, scratch):
    # made-up documents, two of them without a count
    docs = [(i, f"text {i}", "en" if i % 3 else None, "s", None if i < 2 else i) for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    got = jobs.document_manifest(spark, scratch).collect()
    assert {r["doc_id"] for r in got if not r["verified"]} == {i for i in range(2, 60) if zlib.crc32(str(i).encode()) % 7 == 0}
    assert len(got) == 60
