"""Planar geometry and map projection as Spark Column expressions.

Geometries are ``struct<kind, parts: array<array<array<struct<x, y>>>>>``:
polygons (or line pieces), then rings, then vertices.  Polygon rings are
closed and ring 0 is the exterior.  Everything here is built from
``pyspark.sql.functions`` so it runs on executors without Python workers.
Vertex loops use higher-order functions (``transform``, ``aggregate``,
``exists``); they are meant for the short rings of map layers.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ---------------------------------------------------------------------------
# Small helpers
# ---------------------------------------------------------------------------


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Higher-order functions get no common-subexpression elimination, so a
    value used many times inside a lambda is bound through a one-element
    ``transform`` instead of being repeated in the expression tree.
    """
    return F.get(F.transform(F.array(value), body), 0)


def point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def edges(ring: Column, fn: Callable[[Column, Column], Column]) -> Column:
    """Apply ``fn(a, b)`` to each consecutive vertex pair of a vertex array."""
    n = F.size(ring)
    return F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1), fn)


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)


# ---------------------------------------------------------------------------
# Transverse Mercator (UTM) inverse
# ---------------------------------------------------------------------------

# GRS80 ellipsoid (ETRS89): semi-major axis in metres and flattening.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
# UTM zone 30 north: central meridian in degrees, scale, false easting/northing.
UTM30_LON0 = -3.0
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING = 0.0


def _kruger_coefficients(f: float) -> tuple[float, list[float], list[float]]:
    """Rectifying radius factor and the sixth-order Krüger series (Karney 2011)."""
    n = f / (2 - f)
    n2, n3, n4, n5, n6 = n**2, n**3, n**4, n**5, n**6
    a_factor = (1 + n2 / 4 + n4 / 64 + n6 / 256) / (1 + n)
    beta = [
        n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360 - 81 * n5 / 512 + 96199 * n6 / 604800,
        n2 / 48 + n3 / 15 - 437 * n4 / 1440 + 46 * n5 / 105 - 1118711 * n6 / 3870720,
        17 * n3 / 480 - 37 * n4 / 840 - 209 * n5 / 4480 + 5569 * n6 / 90720,
        4397 * n4 / 161280 - 11 * n5 / 504 - 830251 * n6 / 7257600,
        4583 * n5 / 161280 - 108847 * n6 / 3991680,
        20648693 * n6 / 638668800,
    ]
    delta = [
        2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45 + 26 * n5 / 45 - 2854 * n6 / 675,
        7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45 + 2704 * n5 / 315 + 2323 * n6 / 945,
        56 * n3 / 15 - 136 * n4 / 35 - 1262 * n5 / 105 + 73814 * n6 / 2835,
        4279 * n4 / 630 - 332 * n5 / 35 - 399572 * n6 / 14175,
        4174 * n5 / 315 - 144838 * n6 / 6237,
        601676 * n6 / 22275,
    ]
    return a_factor, beta, delta


def utm_to_lonlat(
    x: Column,
    y: Column,
    lon0: float = UTM30_LON0,
    k0: float = UTM_K0,
    false_easting: float = UTM_FALSE_EASTING,
    false_northing: float = UTM_FALSE_NORTHING,
    a: float = GRS80_A,
    f: float = GRS80_F,
) -> Column:
    """Inverse transverse Mercator: easting/northing metres -> struct(x=lon, y=lat) degrees.

    Uses the Krüger series to sixth order in the third flattening, accurate to
    well under a millimetre inside a UTM zone.  No datum shift is applied.
    """
    a_factor, beta, delta = _kruger_coefficients(f)
    scale = k0 * a * a_factor
    xi = (y - F.lit(false_northing)) / F.lit(scale)
    eta = (x - F.lit(false_easting)) / F.lit(scale)

    def from_normalised(s: Column) -> Column:
        xi0, eta0 = s["x"], s["y"]
        xi1 = xi0
        eta1 = eta0
        for j, b in enumerate(beta, start=1):
            xi1 = xi1 - F.lit(b) * F.sin(F.lit(2.0 * j) * xi0) * F.cosh(F.lit(2.0 * j) * eta0)
            eta1 = eta1 - F.lit(b) * F.cos(F.lit(2.0 * j) * xi0) * F.sinh(F.lit(2.0 * j) * eta0)

        def from_conformal(t: Column) -> Column:
            xi_p, eta_p = t["x"], t["y"]
            chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
            lam = F.atan2(F.sinh(eta_p), F.cos(xi_p))

            def geodetic(c: Column) -> Column:
                phi = c
                for j, d in enumerate(delta, start=1):
                    phi = phi + F.lit(d) * F.sin(F.lit(2.0 * j) * c)
                return F.degrees(phi)

            return point(F.lit(lon0) + F.degrees(lam), let(chi, geodetic))

        return let(point(xi1, eta1), from_conformal)

    return let(point(xi, eta), from_normalised)


def reproject_geometry(geom: Column, **utm) -> Column:
    """Convert every vertex of a metric geometry to degrees, keeping its structure."""
    return F.when(
        geom.isNotNull(),
        F.struct(
            geom["kind"].alias("kind"),
            F.transform(
                geom["parts"],
                lambda part: F.transform(
                    part, lambda ring: F.transform(ring, lambda v: utm_to_lonlat(v["x"], v["y"], **utm))
                ),
            ).alias("parts"),
        ),
    )


# ---------------------------------------------------------------------------
# Areas and representative points
# ---------------------------------------------------------------------------


def _shifted_cross(o: Column) -> Callable[[Column, Column], Column]:
    def cross(a: Column, b: Column) -> Column:
        ax, ay = a["x"] - o["x"], a["y"] - o["y"]
        bx, by = b["x"] - o["x"], b["y"] - o["y"]
        return ax * by - bx * ay

    return cross


def ring_signed_area(ring: Column) -> Column:
    """Shoelace area of a closed ring, shifted to its first vertex for precision."""
    return let(F.get(ring, 0), lambda o: array_sum(edges(ring, _shifted_cross(o))) / F.lit(2.0))


def polygon_area(rings: Column) -> Column:
    """|ring 0| minus the absolute areas of the other rings."""
    areas = F.transform(rings, lambda r: F.abs(ring_signed_area(r)))
    return F.get(areas, 0) - (array_sum(areas) - F.get(areas, 0))


def geometry_area(geom: Column) -> Column:
    """Planar area of a Polygon or MultiPolygon, net of holes; NULL for a NULL geometry."""
    return F.when(geom.isNotNull(), array_sum(F.transform(geom["parts"], polygon_area)))


def _ring_moments(ring: Column) -> Column:
    """struct(a = |area|, mx, my): area-weighted centroid moments of one ring."""

    def body(o: Column) -> Column:
        def term(a: Column, b: Column) -> Column:
            ax, ay = a["x"] - o["x"], a["y"] - o["y"]
            bx, by = b["x"] - o["x"], b["y"] - o["y"]
            c = ax * by - bx * ay
            return F.struct(c.alias("c"), ((ax + bx) * c).alias("cx"), ((ay + by) * c).alias("cy"))

        def total(t: Column) -> Column:
            return F.aggregate(
                t,
                F.struct(F.lit(0.0).alias("c"), F.lit(0.0).alias("cx"), F.lit(0.0).alias("cy")),
                lambda acc, v: F.struct(
                    (acc["c"] + v["c"]).alias("c"),
                    (acc["cx"] + v["cx"]).alias("cx"),
                    (acc["cy"] + v["cy"]).alias("cy"),
                ),
            )

        def moments(s: Column) -> Column:
            signed = s["c"] / F.lit(2.0)
            # centroid (shifted) = (sum cx / (6 A), sum cy / (6 A)); moment = |A| * centroid
            sign = F.signum(signed)
            mx = sign * s["cx"] / F.lit(6.0) + F.abs(signed) * o["x"]
            my = sign * s["cy"] / F.lit(6.0) + F.abs(signed) * o["y"]
            return F.struct(F.abs(signed).alias("a"), mx.alias("mx"), my.alias("my"))

        return let(total(edges(ring, term)), moments)

    return let(F.get(ring, 0), body)


def _polygon_moments(rings: Column) -> Column:
    """Net area and moments of one polygon: exterior minus holes."""
    m = F.transform(rings, _ring_moments)

    def net(acc: Column, v: Column) -> Column:
        return F.struct(
            (acc["a"] - v["a"]).alias("a"), (acc["mx"] - v["mx"]).alias("mx"), (acc["my"] - v["my"]).alias("my")
        )

    return F.aggregate(F.slice(m, 2, F.size(m)), F.get(m, 0), net)


def area_centroid(geom: Column) -> Column:
    """Area-weighted centroid of all polygons of a geometry, holes subtracted."""
    pm = F.transform(geom["parts"], _polygon_moments)

    def add(acc: Column, v: Column) -> Column:
        return F.struct(
            (acc["a"] + v["a"]).alias("a"), (acc["mx"] + v["mx"]).alias("mx"), (acc["my"] + v["my"]).alias("my")
        )

    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return let(
        F.aggregate(pm, zero, add),
        lambda s: F.when(s["a"] > 0, point(s["mx"] / s["a"], s["my"] / s["a"])),
    )


def exterior_vertex_mean(geom: Column) -> Column:
    """Plain mean of the first polygon's exterior vertices, the closing vertex included."""
    ring = F.get(F.get(geom["parts"], 0), 0)
    n = F.size(ring).cast("double")
    return point(
        array_sum(F.transform(ring, lambda v: v["x"])) / n,
        array_sum(F.transform(ring, lambda v: v["y"])) / n,
    )


def length_centroid(geom: Column) -> Column:
    """Length-weighted centroid of every segment of every line piece."""
    segs = F.flatten(F.transform(F.flatten(geom["parts"]), lambda r: edges(r, _segment_moment)))
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def add(acc: Column, v: Column) -> Column:
        return F.struct(
            (acc["a"] + v["a"]).alias("a"), (acc["mx"] + v["mx"]).alias("mx"), (acc["my"] + v["my"]).alias("my")
        )

    return let(
        F.aggregate(segs, zero, add),
        lambda s: F.when(s["a"] > 0, point(s["mx"] / s["a"], s["my"] / s["a"])),
    )


def _segment_moment(a: Column, b: Column) -> Column:
    length = F.sqrt((b["x"] - a["x"]) ** 2 + (b["y"] - a["y"]) ** 2)
    return F.struct(
        length.alias("a"),
        (length * (a["x"] + b["x"]) / F.lit(2.0)).alias("mx"),
        (length * (a["y"] + b["y"]) / F.lit(2.0)).alias("my"),
    )


def representative_point(geom: Column) -> Column:
    """One point per feature.

    Point: itself.  Polygon: mean of its exterior vertices including the
    closing one.  MultiPolygon: area-weighted centroid, holes subtracted.
    LineString / MultiLineString: length-weighted centroid of the segments.
    """
    kind = geom["kind"]
    return (
        F.when(geom.isNull(), F.lit(None))
        .when(kind == "Point", F.get(F.get(F.get(geom["parts"], 0), 0), 0))
        .when(kind == "Polygon", exterior_vertex_mean(geom))
        .when(kind == "MultiPolygon", area_centroid(geom))
        .when(kind.isin("LineString", "MultiLineString"), length_centroid(geom))
    )


# ---------------------------------------------------------------------------
# Containment and distance
# ---------------------------------------------------------------------------


def _crossings(ring: Column, px: Column, py: Column) -> Column:
    def crosses(a: Column, b: Column) -> Column:
        straddles = (a["y"] > py) != (b["y"] > py)
        x_at = (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]
        return F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))

    return F.aggregate(edges(ring, crosses), F.lit(0), lambda acc, v: acc + v)


def _on_boundary(ring: Column, px: Column, py: Column) -> Column:
    def on_edge(a: Column, b: Column) -> Column:
        cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
        return (
            (cross == 0)
            & (px >= F.least(a["x"], b["x"]))
            & (px <= F.greatest(a["x"], b["x"]))
            & (py >= F.least(a["y"], b["y"]))
            & (py <= F.greatest(a["y"], b["y"]))
        )

    return F.exists(edges(ring, on_edge), lambda v: v)


def polygon_contains(rings: Column, px: Column, py: Column) -> Column:
    """Strictly inside ring 0 and neither inside nor on any other ring."""
    outer = F.get(rings, 0)
    inside_outer = ((_crossings(outer, px, py) % 2) == 1) & ~_on_boundary(outer, px, py)
    in_hole = F.exists(
        F.slice(rings, 2, F.greatest(F.size(rings) - 1, F.lit(1))),
        lambda r: ((_crossings(r, px, py) % 2) == 1) | _on_boundary(r, px, py),
    )
    holes = F.when(F.size(rings) > 1, in_hole).otherwise(F.lit(False))
    return inside_outer & ~holes


def geometry_contains(geom: Column, px: Column, py: Column) -> Column:
    """A (Multi)Polygon contains the point if any of its polygons does; edges are outside."""
    return F.coalesce(F.exists(geom["parts"], lambda rings: polygon_contains(rings, px, py)), F.lit(False))


def geometry_segments(geom: Column) -> Column:
    """All segments of a geometry as array<struct<ax, ay, bx, by>>.

    A Point (or a one-vertex piece) gives one zero-length segment, so points and
    lines share one distance kernel.
    """

    def ring_segments(r: Column) -> Column:
        single = F.array(
            F.struct(
                F.get(r, 0)["x"].alias("ax"),
                F.get(r, 0)["y"].alias("ay"),
                F.get(r, 0)["x"].alias("bx"),
                F.get(r, 0)["y"].alias("by"),
            )
        )
        many = edges(
            r,
            lambda a, b: F.struct(
                a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")
            ),
        )
        return F.when(F.size(r) == 1, single).otherwise(many)

    return F.flatten(F.transform(F.flatten(geom["parts"]), ring_segments))


def geometry_bbox(geom: Column) -> Column:
    """struct(xmin, ymin, xmax, ymax) over every vertex."""
    verts = F.flatten(F.flatten(geom["parts"]))
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def rotate(x: Column, y: Column, ox: Column, oy: Column, degrees: float) -> tuple[Column, Column]:
    """Counter-clockwise rotation of (x, y) about (ox, oy)."""
    t = math.radians(degrees)
    c, s = math.cos(t), math.sin(t)
    # exact values for quarter turns keep integer inputs exact
    if degrees % 90 == 0:
        c, s = float(round(c)), float(round(s))
    dx, dy = x - ox, y - oy
    return ox + F.lit(c) * dx - F.lit(s) * dy, oy + F.lit(s) * dx + F.lit(c) * dy


def sphere_embedding(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """(cos a cos b, cos a sin b, sin a) with angles in radians."""
    return F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)
