"""Distributed spatial joins built from equi-joins on grid cells.

Catalyst plans a pure range or distance predicate as a nested-loop join, so
every operator here adds the key of a grid cell or tile itself, lets Spark bring
rows together by it and applies the exact predicate afterwards.

* ``box_counts``     – closed-box range counts per group, tile by tile.
* ``nearest``        – nearest point or segment, searched tile by tile.
* ``containing``     – point-in-polygon lookup, last feature wins.
* ``box_median``     – exact neighbourhood medians, tile by tile.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Task code in this module runs in Python workers; ship it by value so workers
# need only numpy, pyarrow and pyspark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from cadastra.functions.geometry import geometry_bbox, geometry_contains
from cadastra.session import save_shared

# Safety margin, in coordinate units, that keeps float rounding away from the
# shortcuts that leave out far features.
_MARGIN = 1e-9


def _cells(lo: Column, hi: Column, size: float, pad: int = 0) -> Column:
    return F.sequence(F.floor(lo / F.lit(size)) - pad, F.floor(hi / F.lit(size)) + pad)


# ---------------------------------------------------------------------------
# Tiles
# ---------------------------------------------------------------------------

TILES = "_tile int, _x0 double, _x1 double, _y0 double, _y1 double"


def _tiled(asked: DataFrame, key: Sequence[str], rows: int) -> tuple[DataFrame, list[tuple]]:
    """Deal positions (``_px, _py``) into tiles of about ``rows`` rows each, or 64 larger ones of up to a million rows.

    Tiles come from quantiles, strips by x and then cuts by y, so a dense block
    gets many small ones.  Where more rows share a position than a tile should
    hold, several tiles cover the same place.

    Returns the rows with ``_tile``, and per tile its number and the box of its
    rows: (tile, x0, x1, y0, y1).
    """
    total = asked.count()
    rows = max(rows, min(total // 64, 1_000_000))
    side = math.ceil(math.sqrt(total / rows)) or 1
    levels = [i / side for i in range(1, side)]

    def place(cuts: Column, value: Column) -> Column:
        return F.size(F.filter(cuts, lambda c: c <= value))

    def literal(values: Sequence[float] | None) -> Column:
        return F.array(*[F.lit(float(v)) for v in values or []]).cast("array<double>")

    tile = F.lit(0)
    if levels:
        strip = place(literal(asked.agg(F.percentile_approx("_px", levels)).first()[0]), F.col("_px"))
        cuts = dict(asked.groupBy(strip.alias("strip")).agg(F.percentile_approx("_py", levels)).collect())
        tile = strip * side + place(F.get(F.array(*[literal(cuts.get(i)) for i in range(side)]), strip), F.col("_py"))
    asked = asked.withColumn("_tile", tile)
    found = asked.groupBy("_tile").agg(F.min("_px"), F.max("_px"), F.min("_py"), F.max("_py"), F.count(F.lit(1))).collect()
    shares = {r[0]: math.ceil(r[5] / (4 * rows)) for r in found}
    if max(shares.values(), default=1) > 1:
        share = F.pmod(F.xxhash64(*key), F.get(F.lit([shares.get(i, 1) for i in range(side * side)]), F.col("_tile"))).cast("int")
        asked = asked.withColumn("_tile", F.col("_tile") + side * side * share)
    return asked, [(r[0] + side * side * i, *r[1:5]) for r in found for i in range(shares[r[0]])]


# ---------------------------------------------------------------------------
# Range count
# ---------------------------------------------------------------------------


def _in_reach(half_x: float, half_y: float) -> Column:
    """Can the point ``_rx, _ry`` lie in the box around a row of the tile?"""
    in_x = F.col("_rx").between(F.col("_x0") - half_x - _MARGIN, F.col("_x1") + half_x + _MARGIN)
    return in_x & F.col("_ry").between(F.col("_y0") - half_y - _MARGIN, F.col("_y1") + half_y + _MARGIN)


def _count_below(ranks: np.ndarray, lo: np.ndarray, hi: np.ndarray, limit: np.ndarray, bits: int) -> np.ndarray:
    """How many of ``ranks[lo:hi]`` are below ``limit``, for arrays of the three; all ranks and limits have up to ``bits`` bits.

    The ranks are split by one bit after the other, highest first (a wavelet matrix),
    so each answer takes one step per bit.
    """
    total = np.zeros(lo.shape, dtype=np.int32)
    limit = limit.astype(np.int32)
    for bit in reversed(range(bits)):
        one = (ranks >> bit & 1).astype(bool)
        zeros = np.concatenate([np.zeros(1, np.int32), np.cumsum(~one, dtype=np.int32)])
        zero_lo, zero_hi = zeros[lo], zeros[hi]
        above = (limit >> bit & 1).astype(bool)
        total += np.where(above, zero_hi - zero_lo, 0)
        lo = np.where(above, zeros[-1] + lo - zero_lo, zero_lo)
        hi = np.where(above, zeros[-1] + hi - zero_hi, zero_hi)
        ranks = np.concatenate([ranks[~one], ranks[one]])
    return total


def _box_counter(key: list[str], half_x: float, half_y: float, around: str):
    """Task code of ``box_counts``: points of each group in the box of each position of one tile."""

    def ends(values: np.ndarray, at: np.ndarray, half: float) -> tuple[np.ndarray, np.ndarray]:
        if around == "right":
            return np.searchsorted(values + half, at, "left"), np.searchsorted(values - half, at, "right")
        return np.searchsorted(values, at - half, "left"), np.searchsorted(values, at + half, "right")

    def count(asked: pa.Table, points: pa.Table) -> pa.Table:
        # neighbours in x look up neighbouring places, which stay in the processor's cache
        asked = asked.take(pc.sort_indices(asked, sort_keys=[("_px", "ascending")]))
        px, py = (asked[c].to_numpy() for c in ("_px", "_py"))
        counts = np.zeros((len(px), 0), dtype=np.int64)
        if points.num_rows:
            group, rx, ry = (points[c].to_numpy() for c in ("_group", "_rx", "_ry"))
            order = np.lexsort((rx, group))
            group, rx, ry = group[order], rx[order], ry[order]
            counts = np.zeros((len(px), group[-1] + 1), dtype=np.int64)
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(group)]):
                by_y = np.argsort(ry[start:end])
                ranks = np.empty(len(by_y), dtype=np.int32)
                ranks[by_y] = np.arange(len(by_y))
                lo, hi = ends(rx[start:end], px, half_x)
                below, upto = _count_below(ranks, np.stack([lo, lo]), np.stack([hi, hi]), np.stack(ends(ry[start:end][by_y], py, half_y)), len(ranks).bit_length())
                counts[:, group[start]] = upto - below
        offsets = np.arange(len(px) + 1, dtype=np.int32) * counts.shape[1]
        return pa.table([*(asked[k] for k in key), pa.ListArray.from_arrays(offsets, counts.ravel())], names=[*key, "counts"])

    return count


def box_counts(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    half_x: float,
    half_y: float,
    group: Column | None = None,
    groups: int = 1,
    left_xy: tuple[str, str] = ("lon", "lat"),
    right_xy: tuple[str, str] = ("lon", "lat"),
    around: str = "right",
    rows_per_task: int = 50_000,
    points_per_task: int = 4_000_000,
) -> DataFrame:
    """Count right points of each group in a closed box, per left row.

    ``around='right'`` tests ``rx - half_x <= lx <= rx + half_x`` (the box is
    centred on each right point); ``around='left'`` tests
    ``lx - half_x <= rx <= lx + half_x``.  Both are the same box up to float
    rounding; the form is kept exact so results match a brute-force check.
    ``group`` numbers the groups from 0 to ``groups - 1``.

    Plan: left rows are dealt into tiles of about ``rows_per_task`` rows, and
    points are copied to the tiles whose boxes they can lie in.  A task sorts the
    points of its tile once and answers every row in a number of steps that is
    logarithmic in the points.  Tiles with more than ``points_per_task`` points
    are counted in parts, which are added up.

    Returns ``key`` and ``counts`` for every left row: an array with one count
    per group, which may end after the last group near the row.
    """
    key = list(key)
    spark = left.sparkSession
    queries = left.select(*key, F.col(left_xy[0]).cast("double").alias("_px"), F.col(left_xy[1]).cast("double").alias("_py"))
    queries, tiles = _tiled(save_shared(queries, "counted-positions"), key, rows_per_task)
    rx, ry = F.col("_rx"), F.col("_ry")
    number = F.lit(0) if group is None else group
    pts = right.select(number.cast("int").alias("_group"), F.col(right_xy[0]).cast("double").alias("_rx"), F.col(right_xy[1]).cast("double").alias("_ry"))
    pts = save_shared(pts.where(rx.isNotNull() & ry.isNotNull() & F.col("_group").isNotNull()), "counted-points")

    copies = pts.join(F.broadcast(spark.createDataFrame(tiles, TILES)), _in_reach(half_x, half_y)).select("_tile", "_group", "_rx", "_ry")
    together = ["_tile"]
    if pts.count() > points_per_task:
        parts = copies.groupBy("_tile").agg(F.ceil(F.count(F.lit(1)) / points_per_task).cast("int").alias("_parts"))
        parts = F.broadcast(save_shared(parts, "tile-parts"))
        copies = copies.join(parts, "_tile").withColumn("_part", F.pmod(F.xxhash64("_group", "_rx", "_ry"), F.col("_parts")).cast("int")).drop("_parts")
        queries = queries.join(parts, "_tile", "left").withColumn("_part", F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts")
        together.append("_part")
    schema = T.StructType([*left.select(*key).schema, T.StructField("counts", T.ArrayType(T.LongType()))])
    counts = queries.groupBy(*together).cogroup(copies.groupBy(*together)).applyInArrow(_box_counter(key, half_x, half_y, around), schema)
    if len(together) > 1:
        sums = [F.sum(F.coalesce(F.get("counts", F.lit(i)), F.lit(0))) for i in range(groups)]
        counts = counts.groupBy(*key).agg(F.array(*sums).alias("counts"))
    return counts


def box_count(left: DataFrame, right: DataFrame, key: Sequence[str], half_x: float, half_y: float, **options) -> DataFrame:
    """``key`` and ``n`` for every left row: the right points in its box (see ``box_counts``)."""
    counts = box_counts(left, right, key, half_x, half_y, **options)
    return counts.select(*key, F.coalesce(F.get("counts", F.lit(0)), F.lit(0)).alias("n"))


# ---------------------------------------------------------------------------
# Nearest neighbour
# ---------------------------------------------------------------------------


def point_segments(df: DataFrame, x: str = "lon", y: str = "lat") -> DataFrame:
    """View points as zero-length segments for ``nearest``."""
    return (
        df.withColumn("_ax", F.col(x))
        .withColumn("_ay", F.col(y))
        .withColumn("_bx", F.col(x))
        .withColumn("_by", F.col(y))
        .where(F.col("_ax").isNotNull() & F.col("_ay").isNotNull())
    )


def _segment_search(key: list[str], keep: list[str], squared: bool):
    """Task code of ``nearest``: the nearest segment for each position of one tile."""

    def away(px, py, ax, ay, bx, by):
        if squared:
            return (px - ax) * (px - ax) + (py - ay) * (py - ay)
        dx, dy = bx - ax, by - ay
        len2 = dx * dx + dy * dy
        t = np.where(len2 > 0, ((px - ax) * dx + (py - ay) * dy) / np.where(len2 > 0, len2, 1.0), 0.0)
        t = np.minimum(np.maximum(t, 0.0), 1.0)
        cx, cy = ax + t * dx, ay + t * dy
        return np.sqrt((px - cx) * (px - cx) + (py - cy) * (py - cy))

    def search(asked: pa.Table, segments: pa.Table) -> pa.Table:
        px, py = (asked[c].to_numpy() for c in ("_px", "_py"))
        best, dist = np.full(len(px), -1), np.full(len(px), np.nan)
        if segments.num_rows:
            # in the order of ids, so that the first of equal distances has the lowest
            segments = segments.take(pc.sort_indices(segments, sort_keys=[(c, "ascending") for c in keep], null_placement="at_start"))
            ends = np.column_stack([segments[c].to_numpy() for c in ("_ax", "_ay", "_bx", "_by")])
            distinct = np.sort(np.unique(ends, axis=0, return_index=True)[1])
            todo = [(np.flatnonzero(~np.isnan(px) & ~np.isnan(py)), distinct)]
            while todo:
                rows, near = todo.pop()
                if not len(rows):
                    continue
                x, y = px[rows], py[rows]
                ax, ay, bx, by = ends[near].T
                x0, x1, y0, y1 = x.min(), x.max(), y.min(), y.max()
                # some segment is at most this far from every row; farther ones than that are nobody's nearest
                reach = np.hypot(np.maximum(np.abs(ax - x0), np.abs(ax - x1)), np.maximum(np.abs(ay - y0), np.abs(ay - y1))).min()
                gap_x = np.maximum(np.maximum(np.minimum(ax, bx) - x1, x0 - np.maximum(ax, bx)), 0.0)
                gap_y = np.maximum(np.maximum(np.minimum(ay, by) - y1, y0 - np.maximum(ay, by)), 0.0)
                near = near[np.hypot(gap_x, gap_y) <= reach + _MARGIN]
                if len(rows) > 1 and len(rows) * len(near) > 1 << 16:
                    order = np.argpartition(x if x1 - x0 > y1 - y0 else y, len(rows) // 2)
                    todo += [(rows[order[: len(rows) // 2]], near), (rows[order[len(rows) // 2 :]], near)]
                    continue
                found = away(x[:, None], y[:, None], *ends[near].T)
                first = found.argmin(axis=1)
                best[rows], dist[rows] = near[first], found[np.arange(len(rows)), first]
        none = best < 0
        places = pa.array(best, mask=none)
        values = [segments[c].combine_chunks().take(places) if segments.num_rows else pa.nulls(len(px), segments.schema.field(c).type) for c in keep]
        return pa.table([*(asked[k] for k in key), *values, pa.array(dist, mask=none)], names=[*key, *keep, "_dist"])

    return search


def nearest(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    right_id: str,
    payload: Sequence[str] = (),
    left_xy: tuple[str, str] = ("lon", "lat"),
    metric: str = "d2",
    distance_name: str = "distance",
    rows_per_task: int = 50_000,
) -> DataFrame:
    """For every left row, the nearest right feature; ties go to the lowest ``right_id``.

    ``right`` holds one row per segment with columns ``_ax, _ay, _bx, _by``
    (see ``point_segments`` for points).  ``metric='d2'`` is the squared
    distance between points; ``metric='d'`` the true distance to a segment.

    Plan: left rows are dealt into tiles of about ``rows_per_task`` rows.  Some
    segment is within a known reach of a whole tile, so only segments within
    that reach of the tile's box can be the nearest of one of its rows; they
    are copied to the tile, and each tile is searched in one task.  Every left
    row is shuffled once, however dense either side is.

    Returns every left row with ``right_id``, ``payload`` and the distance
    (NULL when ``right`` is empty or the row has no position).
    """
    key, keep = list(key), [right_id, *payload]
    spark = left.sparkSession
    segs = save_shared(right.select(*keep, "_ax", "_ay", "_bx", "_by"), "search-segments")
    queries = left.select(*key, F.col(left_xy[0]).cast("double").alias("_px"), F.col(left_xy[1]).cast("double").alias("_py"))
    queries, tiles = _tiled(save_shared(queries, "search-positions"), key, rows_per_task)

    ax, ay, bx, by, x0, x1, y0, y1 = (F.col(c) for c in ("_ax", "_ay", "_bx", "_by", "_x0", "_x1", "_y0", "_y1"))
    boxes = spark.createDataFrame(tiles, TILES)
    farthest = F.hypot(F.greatest(F.abs(ax - x0), F.abs(ax - x1)), F.greatest(F.abs(ay - y0), F.abs(ay - y1)))
    reach = segs.crossJoin(F.broadcast(boxes)).groupBy("_tile", "_x0", "_x1", "_y0", "_y1").agg(F.min(farthest).alias("_reach"))
    gap_x = F.greatest(F.least(ax, bx) - x1, x0 - F.greatest(ax, bx), F.lit(0.0))
    gap_y = F.greatest(F.least(ay, by) - y1, y0 - F.greatest(ay, by), F.lit(0.0))
    copies = segs.join(F.broadcast(reach), F.hypot(gap_x, gap_y) <= F.col("_reach") + _MARGIN).select("_tile", *keep, "_ax", "_ay", "_bx", "_by")

    schema = T.StructType([*(left.select(*key).schema), *(right.select(*keep).schema), T.StructField("_dist", T.DoubleType())])
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schema])
    found = queries.groupBy("_tile").cogroup(copies.groupBy("_tile")).applyInArrow(_segment_search(key, keep, metric == "d2"), schema)
    return found.withColumnRenamed("_dist", distance_name)


# ---------------------------------------------------------------------------
# Containment
# ---------------------------------------------------------------------------


def containing(
    left: DataFrame,
    zones: DataFrame,
    key: Sequence[str],
    value: str,
    order: str = "feature_id",
    left_xy: tuple[str, str] = ("lon", "lat"),
    geom: str = "geom",
    cell: float | None = None,
) -> DataFrame:
    """The ``value`` of the containing zone with the highest ``order`` per left row.

    Zones are indexed in every grid cell their bounding box touches; each left
    point probes its one cell, tests the box, then counts ray crossings over
    all rings (edges and holes are outside).  The left join keeps every left
    row: ``value`` is NULL where no zone contains the point.
    """
    key = list(key)
    z = zones.where(F.col(geom).isNotNull()).select(F.col(order).alias("_ord"), F.col(value).alias("_val"), F.col(geom).alias("_g"))
    z = z.withColumn("_bb", geometry_bbox(F.col("_g")))
    if cell is None:
        row = z.agg(F.avg(F.greatest(F.col("_bb.xmax") - F.col("_bb.xmin"), F.col("_bb.ymax") - F.col("_bb.ymin")))).first()
        cell = (row[0] or 1.0) / 2.0 or 1.0
    z = (
        z.withColumn("_ci", F.explode(_cells(F.col("_bb.xmin"), F.col("_bb.xmax"), cell)))
        .withColumn("_cj", F.explode(_cells(F.col("_bb.ymin"), F.col("_bb.ymax"), cell)))
    )
    q = left.select(*[F.col(k) for k in key], F.col(left_xy[0]).alias("_px"), F.col(left_xy[1]).alias("_py"))
    q = q.withColumn("_ci", F.floor(F.col("_px") / F.lit(cell))).withColumn("_cj", F.floor(F.col("_py") / F.lit(cell)))
    px, py = F.col("_px"), F.col("_py")
    cond = (
        (q["_ci"] == z["_ci"])
        & (q["_cj"] == z["_cj"])
        & (px >= z["_bb"]["xmin"])
        & (px <= z["_bb"]["xmax"])
        & (py >= z["_bb"]["ymin"])
        & (py <= z["_bb"]["ymax"])
        & geometry_contains(z["_g"], px, py)
    )
    joined = q.join(z, cond, "left")
    return joined.groupBy(*[q[k] for k in key]).agg(F.max_by(F.col("_val"), F.col("_ord")).alias(value))


# ---------------------------------------------------------------------------
# Neighbourhood median
# ---------------------------------------------------------------------------


def _box_medians(key: list[str], columns: list[str], half_x: float, half_y: float, approx: float | None):
    """Task code of ``box_median``: medians around each position of one tile."""

    def selected(values: np.ndarray, ranks: np.ndarray, lo: np.ndarray, hi: np.ndarray, y_range: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """Rank of the ``nth`` smallest value with its y rank in ``y_range``, among ``values[lo:hi]``.

        Found one bit after the other: are there enough such values without the bit?
        """
        found, bits = np.zeros(len(nth), dtype=np.int32), len(values).bit_length()
        for bit in reversed(range(bits)):
            one = (values >> bit & 1).astype(bool)
            zeros = np.concatenate([np.zeros(1, np.int32), np.cumsum(~one, dtype=np.int32)])
            zero_lo, zero_hi = zeros[lo], zeros[hi]
            below, upto = _count_below(ranks[~one], np.stack([zero_lo] * 2), np.stack([zero_hi] * 2), y_range, bits)
            above = nth >= upto - below
            found += above.astype(np.int32) << bit
            nth = np.where(above, nth - (upto - below), nth)
            lo = np.where(above, zeros[-1] + lo - zero_lo, zero_lo)
            hi = np.where(above, zeros[-1] + hi - zero_hi, zero_hi)
            values, ranks = np.concatenate([values[~one], values[one]]), np.concatenate([ranks[~one], ranks[one]])
        return found

    def medians(asked: pa.Table, around: pa.Table) -> pa.Table:
        # neighbours in x look up neighbouring places, which stay in the processor's cache
        asked = asked.take(pc.sort_indices(asked, sort_keys=[("_px", "ascending")]))
        px, py = (asked[c].to_numpy() for c in ("_px", "_py"))
        out = {f"_m_{c}": np.full(len(px), np.nan) for c in columns}
        if around.num_rows:
            around = around.take(pc.sort_indices(around, sort_keys=[("_rx", "ascending")]))
        for c in columns if around.num_rows else []:
            value = around[f"_v_{c}"].to_numpy()
            known = ~np.isnan(value)
            value, rx, ry = value[known], around["_rx"].to_numpy()[known], around["_ry"].to_numpy()[known]
            by_value, by_y = np.argsort(value), np.argsort(ry)
            values, ranks = np.empty((2, len(value)), dtype=np.int32)
            values[by_value] = ranks[by_y] = np.arange(len(value))
            lo, hi = np.searchsorted(rx, px - half_x, "left"), np.searchsorted(rx, px + half_x, "right")
            y_range = np.stack([np.searchsorted(ry[by_y], py - half_y, "left"), np.searchsorted(ry[by_y], py + half_y, "right")])
            below, upto = _count_below(ranks, np.stack([lo] * 2), np.stack([hi] * 2), y_range, len(ranks).bit_length())
            n = upto - below
            rows = np.flatnonzero(n)
            # an even count has two middle values; past 100 values the lower one may stand for both
            even = rows[(n[rows] % 2 == 0) & ((n[rows] <= 100) | (approx is None))]
            both = np.concatenate([rows, even])
            nth = np.concatenate([(n[rows] - 1) // 2, n[even] // 2]).astype(np.int32)
            middle = value[by_value][selected(values, ranks, lo[both], hi[both], y_range[:, both], nth)]
            found = out[f"_m_{c}"]
            found[rows] = middle[: len(rows)]
            found[even] = (found[even] + middle[len(rows) :]) / 2.0
        return pa.table([*(asked[k] for k in key), *(pa.array(v) for v in out.values())], names=[*key, *out])

    return medians


def box_median(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    half_x: float,
    half_y: float,
    left_xy: tuple[str, str] = ("lon", "lat"),
    right_xy: tuple[str, str] = ("lon", "lat"),
    rows_per_task: int = 50_000,
    approx: float | None = None,
) -> DataFrame:
    """Median of each column over the right rows in the closed box around each left row.

    Left rows are dealt into tiles of about ``rows_per_task`` rows, and right rows
    are copied to the tiles whose boxes they can lie in.  Medians do not merge, so
    a task holds all right rows around its tile; it ranks them once and finds each
    median bit by bit, in steps that grow with the logarithm of their number.
    NULL values are ignored; the median of an even count is the mean of the two
    middle values.

    With ``approx`` set, boxes with more than 100 values may return the lower
    middle value instead of the mean of the two, a value whose rank is within
    one of the median.

    Returns ``key + ['_m_<column>' ...]`` for every left row (NaN when no value).
    """
    key, columns = list(key), list(columns)
    spark = left.sparkSession
    queries = left.select(*key, F.col(left_xy[0]).cast("double").alias("_px"), F.col(left_xy[1]).cast("double").alias("_py"))
    queries, tiles = _tiled(save_shared(queries, "median-positions"), key, rows_per_task)
    values = [F.col(c).cast("double").alias(f"_v_{c}") for c in columns]
    around = right.select(F.col(right_xy[0]).cast("double").alias("_rx"), F.col(right_xy[1]).cast("double").alias("_ry"), *values)
    copies = around.join(F.broadcast(spark.createDataFrame(tiles, TILES)), _in_reach(half_x, half_y)).drop("_x0", "_x1", "_y0", "_y1")
    schema = T.StructType([*left.select(*key).schema, *(T.StructField(f"_m_{c}", T.DoubleType()) for c in columns)])
    return queries.groupBy("_tile").cogroup(copies.groupBy("_tile")).applyInArrow(_box_medians(key, columns, half_x, half_y, approx), schema)
