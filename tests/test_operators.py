"""Worked cases and brute-force checks of the core operators on small built tables."""

import math
import random
import statistics
import time

import pytest
from pyspark.sql import functions as F

from cadastra.functions import geometry as G
from cadastra.operators import spatial as S
from cadastra.plans import labels as LB
from cadastra.sources.tables import GEOMETRY

SQUARE_WITH_HOLE = [[
    [{"x": 0.0, "y": 0.0}, {"x": 4.0, "y": 0.0}, {"x": 4.0, "y": 4.0}, {"x": 0.0, "y": 4.0}, {"x": 0.0, "y": 0.0}],
    [{"x": 1.0, "y": 1.0}, {"x": 2.0, "y": 1.0}, {"x": 2.0, "y": 2.0}, {"x": 1.0, "y": 2.0}, {"x": 1.0, "y": 1.0}],
]]


def test_geometry_worked_cases(spark):
    g = spark.createDataFrame([({"kind": "Polygon", "parts": SQUARE_WITH_HOLE},)], f"geom {GEOMETRY.simpleString()}")
    r = g.select(
        G.geometry_area(F.col("geom")).alias("area"),
        G.geometry_contains(F.col("geom"), F.lit(3.0), F.lit(3.0)).alias("in33"),
        G.geometry_contains(F.col("geom"), F.lit(1.5), F.lit(1.5)).alias("hole"),
        G.geometry_contains(F.col("geom"), F.lit(4.0), F.lit(2.0)).alias("edge"),
    ).first()
    assert r["area"] == 15.0 and r["in33"] and not r["hole"] and not r["edge"]
    outer = [[SQUARE_WITH_HOLE[0][0]]]
    p = spark.createDataFrame([({"kind": "Polygon", "parts": outer},)], f"geom {GEOMETRY.simpleString()}")
    rp = p.select(G.representative_point(F.col("geom")).alias("p")).first()["p"]
    assert (rp["x"], rp["y"]) == (1.6, 1.6)


def test_utm_inverse_check_values(spark):
    df = spark.createDataFrame([(500000.0, 0.0), (500000.0, 4427757.219)], "x double, y double")
    rows = df.select(G.utm_to_lonlat(F.col("x"), F.col("y")).alias("p")).collect()
    assert abs(rows[0]["p"]["x"] + 3) < 1e-12 and abs(rows[0]["p"]["y"]) < 1e-12
    assert abs(rows[1]["p"]["x"] + 3) < 1e-9 and abs(rows[1]["p"]["y"] - 40) < 1e-7


def _points(n, seed):
    rnd = random.Random(seed)
    # a dense block plus a sparse spread, with exact repeats of some positions
    pts = [(i, rnd.uniform(0, 1), rnd.uniform(0, 1)) for i in range(n)]
    pts += [(n + i, 0.5 + rnd.uniform(0, 0.01), 0.5 + rnd.uniform(0, 0.01)) for i in range(n)]
    pts += [(2 * n + i, pts[i][1], pts[i][2]) for i in range(5)]
    return pts


def test_box_count_matches_brute_force(spark):
    left = _points(150, 1)
    right = _points(100, 2)
    hx, hy = 0.05, 0.04
    L = spark.createDataFrame(left, "id long, lon double, lat double")
    R = spark.createDataFrame(right, "rid long, lon double, lat double")
    got = {r["id"]: r["n"] for r in S.box_count(L, R, ["id"], hx, hy, around="right").collect()}
    for i, x, y in left:
        want = sum(1 for _, a, b in right if a - hx <= x <= a + hx and b - hy <= y <= b + hy)
        assert got.get(i, 0) == want


def test_nearest_matches_brute_force(spark):
    left = _points(80, 3)
    right = _points(30, 4)
    L = spark.createDataFrame(left, "id long, lon double, lat double")
    R = S.point_segments(spark.createDataFrame(right, "rid long, lon double, lat double"))
    got = {r["id"]: (r["rid"], r["d"]) for r in S.nearest(L, R, ["id"], "rid", distance_name="d").collect()}
    for i, x, y in left:
        best = min(((a - x) ** 2 + (b - y) ** 2, r) for r, a, b in right)
        assert got[i] == (best[1], best[0])


def test_nearest_segments_in_many_tiles(spark):
    rnd = random.Random(8)
    left = _points(300, 6) + [(9999, None, None)]
    right = [(i // 2, rnd.uniform(0, 1), rnd.uniform(0, 1), rnd.uniform(0, 1), rnd.uniform(0, 1)) for i in range(60)]
    L = spark.createDataFrame(left, "id long, lon double, lat double")
    R = spark.createDataFrame(right, "rid long, _ax double, _ay double, _bx double, _by double")
    got = {r["id"]: (r["rid"], r["distance"]) for r in S.nearest(L, R, ["id"], "rid", metric="d", rows_per_task=40).collect()}
    assert len(got) == len(left) and got[9999] == (None, None)
    for i, x, y in left[:-1]:
        found = []
        for rid, ax, ay, bx, by in right:
            t = min(max(((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / ((bx - ax) ** 2 + (by - ay) ** 2), 0), 1)
            found.append((math.hypot(x - ax - t * (bx - ax), y - ay - t * (by - ay)), rid))
        assert got[i][0] == min(found)[1] and got[i][1] == pytest.approx(min(found)[0])
    assert {r["rid"] for r in S.nearest(L, R.limit(0), ["id"], "rid").collect()} == {None}


def _scattered(spark, n, seed):
    return spark.range(n).select("id", (F.rand(seed) / 100).alias("lon"), (F.rand(seed + 1) / 100).alias("lat"))


def test_dense_block_is_not_compared_pair_by_pair(spark):
    # 100,000 rows and as many points within a hundredth of the extent are ten billion pairs
    left, right = _scattered(spark, 100_000, 1), _scattered(spark, 100_000, 3).union(spark.createDataFrame([(-1, 1.0, 1.0)], "id long, lon double, lat double"))
    started = time.monotonic()
    assert S.nearest(left, S.point_segments(right.withColumnRenamed("id", "rid")), ["id"], "rid").where("distance < 1e-6").count() == 100_000
    assert S.box_count(left, right, ["id"], 0.002, 0.002).agg(F.min("n")).first()[0] > 3000
    values = right.withColumn("v", F.col("id").cast("double"))
    assert 0 < S.box_median(left, values, ["id"], ["v"], 0.002, 0.002).agg(F.min("_m_v")).first()[0] < 100_000
    assert time.monotonic() - started < 60


def test_box_counts_by_group_in_parts(spark):
    left, right = _points(150, 1), _points(100, 2)
    L = spark.createDataFrame(left, "id long, lon double, lat double")
    R = spark.createDataFrame(right, "rid long, lon double, lat double")
    found = S.box_counts(L, R, ["id"], 0.05, 0.04, group=F.col("rid") % 3, groups=3, around="left", rows_per_task=50, points_per_task=20)
    got = {r["id"]: r["counts"] for r in found.collect()}
    for i, x, y in left:
        inside = [r for r, a, b in right if x - 0.05 <= a <= x + 0.05 and y - 0.04 <= b <= y + 0.04]
        assert got[i] == [sum(r % 3 == g for r in inside) for g in range(3)]


def test_box_median_exact(spark):
    left = spark.createDataFrame([(1, 0.0, 0.0), (2, 10.0, 10.0)], "id long, lon double, lat double")
    right = spark.createDataFrame(
        [(0.1, 0.1, 1.0), (0.2, 0.0, 2.0), (-0.1, 0.0, 3.0), (0.0, 0.2, 10.0), (0.0, 0.0, None)],
        "lon double, lat double, v double",
    )
    m = {r["id"]: r["_m_v"] for r in S.box_median(left, right, ["id"], ["v"], 0.5, 0.5).collect()}
    assert m[1] == 2.5 and (m[2] is None or math.isnan(m[2]))


@pytest.mark.parametrize("approx", [None, 0.01])
def test_box_median_matches_brute_force(spark, approx):
    rnd = random.Random(5)
    left = _points(120, 1)
    right = [(x, y, None if i % 9 == 0 else float(rnd.randrange(40))) for i, x, y in _points(200, 2)]
    L = spark.createDataFrame(left, "id long, lon double, lat double")
    R = spark.createDataFrame(right, "lon double, lat double, v double")
    got = {r["id"]: r["_m_v"] for r in S.box_median(L, R, ["id"], ["v"], 0.05, 0.04, rows_per_task=50, approx=approx).collect()}
    for i, x, y in left:
        inside = sorted(v for a, b, v in right if v is not None and x - 0.05 <= a <= x + 0.05 and y - 0.04 <= b <= y + 0.04)
        if approx and len(inside) > 100:
            assert got[i] == inside[(len(inside) - 1) // 2]
        else:
            assert got[i] == statistics.median(inside) if inside else math.isnan(got[i])


def test_macro_metrics_worked_case(spark):
    df = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], "t int, p int")
    m = {r["metric"]: r["value"] for r in LB.macro_metrics_of(df, "t", "p").collect()}
    assert m["accuracy"] == pytest.approx(0.75)
    assert m["precision_macro"] == pytest.approx(0.833333, abs=1e-6)
    assert m["f1_macro"] == pytest.approx(0.733333, abs=1e-6)
    assert m["f2_macro"] == pytest.approx(0.732323, abs=1e-6)


def test_ordered_target_encoding_worked_case(spark):
    train = spark.createDataFrame([("1", "a", 1), ("2", "a", 0), ("3", "b", 1), ("4", "a", 0)], "ID string, c string, y int")
    score = spark.createDataFrame([("s1", "a"), ("s2", "b"), ("s3", "z")], "ID string, c string")
    et, es = LB.ordered_target_encoding_of(train, score, "c", "y")
    assert {r["ID"]: r["encoded"] for r in et.collect()} == {"1": 0.5, "2": 0.75, "3": 0.5, "4": 0.5}
    assert {r["ID"]: r["encoded"] for r in es.collect()} == {"s1": 0.375, "s2": 0.5, "s3": 0.5}
