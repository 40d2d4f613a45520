"""Nearest rows and synthetic rows against brute force."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadastra.operators.oversampling import nearest_rows, smote


@pytest.fixture(scope="module")
def points():
    # made-up points of three groups, some of them equal
    rng = np.random.default_rng(5)
    rows = [(g, f"{g}{i}", [float(rng.integers(0, 60)), float(rng.normal() * 9), float(rng.normal())]) for g, n in (("a", 400), ("b", 37), ("c", 3)) for i in range(n)]
    return rows + [("a", f"copy{i}", [30.0, 0.0, 0.0]) for i in range(40)]


def _brute(points, k):
    groups = defaultdict(list)
    for g, key, values in points:
        groups[g].append((key, np.array(values)))
    return {key: sorted((float(np.sqrt(((v - w) ** 2).sum())), other) for other, w in groups[g] if other != key)[:k] for g in groups for key, v in groups[g]}


@pytest.mark.parametrize("block_rows", [16, 4096])
def test_nearest_rows_equal_comparing_all(spark, points, block_rows):
    rows = spark.createDataFrame(points, "group string, key string, values array<double>").repartition(4)
    got = {r["key"]: [(f["away"], f["key"]) for f in r["found"]] for r in nearest_rows(rows, 5, block_rows).collect()}
    expected = _brute(points, 5)
    assert got.keys() == expected.keys()
    for key, near in expected.items():
        assert [n[1] for n in got[key]] == [n[1] for n in near] and np.allclose([n[0] for n in got[key]], [n[0] for n in near])


def test_synthetic_rows_lie_between_near_rows(spark, points):
    rows = spark.createDataFrame([(k, g, *v) for g, k, v in points] + [("x", "b", None, 1.0, 1.0), ("y", "d", 1.0, 2.0, 3.0)], "ID string, label string, p double, q double, r double")
    grown = smote(rows, "ID", "label", ["p", "q", "r"], majority="a", factor=2.6).collect()
    sizes = Counter(r["label"] for r in grown)
    assert sizes == {"a": 440, "b": int(2.6 * 38), "c": int(2.6 * 3), "d": 2}
    near, place = _brute(points, 5), {k: np.array(v) for _, k, v in points}
    lines = {g: [(place[k], place[o]) for gg, k, _ in points if gg == g for _, o in near[k]] for g in ("b", "c")}
    for r in grown:
        if r["synthetic"] and r["label"] in lines:
            x = np.array([r["p"], r["q"], r["r"]])
            gaps = [abs(np.linalg.norm(x - a) + np.linalg.norm(x - b) - np.linalg.norm(a - b)) for a, b in lines[r["label"]]]
            assert min(gaps) < 1e-9 and r["ID"] is None
    assert sum(not r["synthetic"] for r in grown) == rows.count()
