"""Georeferencing of raw cadastral grid positions by least squares on control points.

Two ordinary least-squares models relate the raw grid to degrees::

    Lat = a0 + a1*Y + a2*Sur + a3*Oeste
    Lon = b0 + b1*X + b2*Sur + b3*Oeste

with half-plane indicators ``Sur = Y > 165724537`` and ``Oeste = X > 2208137136``
(strict; the names are historical and flag the opposite halves).  The fit
aggregates the normal equations with one Spark ``agg`` over the control-point
table and solves the 4 x 4 system on the driver, so it costs one pass however
many control points there are.  Raw positions are shifted to the thresholds
and scaled by 1e-6 before squaring; the raw design is too ill-conditioned to
solve directly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Thresholds of the half-plane indicators on the raw grid.
SUR_Y = 165724537
OESTE_X = 2208137136
SCALE = 1e6
# Central landmark in degrees (lat, lon).
LANDMARK_LAT = 40.418460
LANDMARK_LON = -3.706529


def sur(y: Column) -> Column:
    return (y > F.lit(SUR_Y)).cast("int")


def oeste(x: Column) -> Column:
    return (x > F.lit(OESTE_X)).cast("int")


def _u(y: Column) -> Column:
    return (y - F.lit(SUR_Y)).cast("double") / F.lit(SCALE)


def _v(x: Column) -> Column:
    return (x - F.lit(OESTE_X)).cast("double") / F.lit(SCALE)


class SingularDesign(ValueError):
    """The control points do not determine a unique least-squares fit."""


@dataclass(frozen=True)
class GeoreferenceFit:
    """Coefficients on the shifted, scaled design (see module docstring)."""

    lat: tuple[float, float, float, float]
    lon: tuple[float, float, float, float]

    def raw_coefficients(self) -> list[tuple[str, str, float]]:
        """(target, term, coefficient) on the raw integer grid."""
        a0, a1, a2, a3 = self.lat
        b0, b1, b2, b3 = self.lon
        return [
            ("Lat", "intercept", a0 - a1 * SUR_Y / SCALE),
            ("Lat", "Y", a1 / SCALE),
            ("Lat", "Sur", a2),
            ("Lat", "Oeste", a3),
            ("Lon", "intercept", b0 - b1 * OESTE_X / SCALE),
            ("Lon", "X", b1 / SCALE),
            ("Lon", "Sur", b2),
            ("Lon", "Oeste", b3),
        ]

    def lat_expr(self, x: Column, y: Column) -> Column:
        a0, a1, a2, a3 = self.lat
        return F.lit(a0) + F.lit(a1) * _u(y) + F.lit(a2) * sur(y) + F.lit(a3) * oeste(x)

    def lon_expr(self, x: Column, y: Column) -> Column:
        b0, b1, b2, b3 = self.lon
        return F.lit(b0) + F.lit(b1) * _v(x) + F.lit(b2) * sur(y) + F.lit(b3) * oeste(x)


def _normal_equation_sums(design: list[Column], target: Column, prefix: str) -> list[Column]:
    cols = []
    for i, a in enumerate(design):
        for j, b in enumerate(design):
            if j >= i:
                cols.append(F.sum(a * b).alias(f"{prefix}g{i}{j}"))
        cols.append(F.sum(a * target).alias(f"{prefix}t{i}"))
    return cols


def _solve(row, prefix: str, k: int) -> tuple[float, ...]:
    g = np.zeros((k, k))
    t = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"{prefix}g{i}{j}"]
        t[i] = row[f"{prefix}t{i}"]
    if np.linalg.matrix_rank(g) < k:
        raise SingularDesign("control points do not determine the georeferencing fit")
    return tuple(float(c) for c in np.linalg.solve(g, t))


def fit_georeference(control_points: DataFrame) -> GeoreferenceFit:
    """Fit both models from a table with columns X, Y (long), Lat, Lon (double)."""
    x, y = F.col("X"), F.col("Y")
    one = F.lit(1.0)
    s, o = sur(y).cast("double"), oeste(x).cast("double")
    lat_design = [one, _u(y), s, o]
    lon_design = [one, _v(x), s, o]
    row = control_points.agg(
        *_normal_equation_sums(lat_design, F.col("Lat"), "a"),
        *_normal_equation_sums(lon_design, F.col("Lon"), "b"),
    ).first()
    if row is None or row["ag00"] is None:
        raise SingularDesign("no control points")
    return GeoreferenceFit(lat=_solve(row, "a", 4), lon=_solve(row, "b", 4))


def georeference(df: DataFrame, fit: GeoreferenceFit, x: str = "X", y: str = "Y") -> DataFrame:
    """Add lat, lon and the two landmark distances to a table of raw positions."""
    lat = fit.lat_expr(F.col(x), F.col(y))
    lon = fit.lon_expr(F.col(x), F.col(y))
    out = df.withColumn("lat", lat).withColumn("lon", lon)
    dlat = F.col("lat") - F.lit(LANDMARK_LAT)
    dlon = F.col("lon") - F.lit(LANDMARK_LON)
    return out.withColumn("dist_eucl_sol", F.sqrt(dlat * dlat + dlon * dlon)).withColumn(
        "dist_taxi_sol", dlat + dlon
    )


def residuals(control_points: DataFrame, fit: GeoreferenceFit) -> DataFrame:
    """Per control point: fitted values and residuals of both models."""
    x, y = F.col("X"), F.col("Y")
    return control_points.select(
        "Lugar",
        F.col("Lat"),
        fit.lat_expr(x, y).alias("lat_fitted"),
        (F.col("Lat") - fit.lat_expr(x, y)).alias("lat_residual"),
        F.col("Lon"),
        fit.lon_expr(x, y).alias("lon_fitted"),
        (F.col("Lon") - fit.lon_expr(x, y)).alias("lon_residual"),
    )
