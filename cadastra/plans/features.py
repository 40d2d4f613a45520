"""Per-parcel features from the parcel's own columns.

Band summaries, spectral indices, colour spaces, shape interactions,
coordinate features and fitted scalers.  Every statistic (ranges, means,
deviations, components) is fitted on the distinct training parcels only and
replayed unchanged on scoring parcels.  Wide outputs are built in a single
``select`` so Catalyst emits one projection, not a chain of ``withColumn``.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions import geometry as G
from cadastra.functions import spectral as SP
from cadastra.operators import transforms as TR
from cadastra.sources.tables import BAND_NAMES, BANDS, LEVELS, SHAPE_COLUMNS, all_parcels, quantile_columns, train_parcels

KEY = ["source", "ID"]
SCALED_COLUMNS = ["AREA", "GEOM_R1", "GEOM_R2", "GEOM_R3", "GEOM_R4", "CONTRUCTIONYEAR"]
# Quantile levels used for per-level indices: every level but the median.
INDEX_LEVELS = [lv for lv in LEVELS if lv != "0_5"]


def _mean_of_present(cols: list[Column]) -> Column:
    present = F.filter(F.array(*cols), lambda v: v.isNotNull())
    total = F.aggregate(present, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(present) > 0, total / F.size(present))


def band_means(df: DataFrame) -> dict[str, Column]:
    """media_<B>: mean of a band's non-null quantiles; std_<B>: p90 - p10."""
    out = {}
    for b in BANDS:
        name = BAND_NAMES[b]
        out[f"media_{name}"] = _mean_of_present([F.col(f"Q_{b}_{lv}") for lv in LEVELS])
        out[f"std_{name}"] = F.col(f"Q_{b}_0_9") - F.col(f"Q_{b}_0_1")
    return out


def band_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean and inter-decile spread of each of the four bands per parcel."""
    p = all_parcels(spark, root)
    m = band_means(p)
    order = [c for name in ("R", "G", "B", "NIR") for c in (f"media_{name}", f"std_{name}")]
    return p.select(*KEY, *[m[c].alias(c) for c in order])


def shape_products() -> dict[str, Column]:
    """Products of the shape descriptors with each other, with the area and with themselves."""
    g = {c: F.col(c) for c in SHAPE_COLUMNS}
    pairs = {f"{a}_x_{b}": g[a] * g[b] for a, b in combinations(SHAPE_COLUMNS, 2)}
    return pairs | {f"{c}_x_area": g[c] * F.col("AREA") for c in g} | {f"{c}_2": g[c] * g[c] for c in g}


def shape_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise products of shape descriptors, products with area, and squares."""
    return train_parcels(spark, root).select("ID", *(c.alias(n) for n, c in shape_products().items()))


def _scaled_band_means(spark: SparkSession, root: str) -> tuple[DataFrame, dict[str, Column]]:
    """All parcels with media_R/G/B/NIR, and their min-max scaled Columns (training range)."""
    p = all_parcels(spark, root)
    m = band_means(p)
    names = ["media_R", "media_G", "media_B", "media_NIR"]
    p = p.select(*KEY, *[m[n].alias(n) for n in names])
    stats = TR.fit_min_max(p.where(F.col("source") == "train"), names)
    scaled = {n: TR.min_max(stats, n) for n in names}
    return p, scaled


def spectral_indices(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-two indices of the scaled band means; NPCRI and AVI gaps take training means."""
    p, s = _scaled_band_means(spark, root)
    idx = SP.indices(s["media_R"], s["media_G"], s["media_B"], s["media_NIR"], div=SP.null_div)
    idx = {k: SP.nan_to_null(v) for k, v in idx.items()}
    raw = p.select(*KEY, *[idx[k].alias(k) for k in SP.INDEX_NAMES])
    means = TR.fit_means(raw.where(F.col("source") == "train"), ["NPCRI", "AVI"])
    fill = {k: F.coalesce(F.col(k), F.lit(means[k])) if means[k] is not None else F.col(k) for k in ("NPCRI", "AVI")}
    return raw.select(*KEY, *[fill.get(k, F.col(k)).alias(k) for k in SP.INDEX_NAMES])


def yuv_colors(spark: SparkSession, root: str) -> DataFrame:
    """Scaled red, green and blue band means in the YUV colour space."""
    p, s = _scaled_band_means(spark, root)
    c = SP.yuv(s["media_R"], s["media_G"], s["media_B"])
    return p.select(*KEY, *[c[k].alias(k) for k in "YUV"])


def _level_columns(level: str) -> dict[str, str]:
    return {"R": f"Q_R_4_{level}", "G": f"Q_G_3_{level}", "B": f"Q_B_2_{level}", "N": f"Q_NIR_8_{level}"}


def spectral_indices_by_level_wide(spark: SparkSession, root: str) -> DataFrame:
    """One column ``<index>__<level>`` per index and level (see ``spectral_indices_by_level``)."""
    p = all_parcels(spark, root)
    band_cols = [c for lv in INDEX_LEVELS for c in _level_columns(lv).values()]
    stats = TR.fit_min_max(p.where(F.col("source") == "train"), band_cols)
    raw = {}
    for lv in INDEX_LEVELS:
        cols = _level_columns(lv)
        sc = {k: TR.min_max(stats, v) for k, v in cols.items()}
        idx = SP.indices(sc["R"], sc["G"], sc["B"], sc["N"], div=SP.ieee_div, with_mgrvi=True)
        for name in SP.LEVEL_INDEX_NAMES:
            v = idx[name]
            # +inf -> 0; -inf kept; NaN and NULL are filled below
            raw[f"{name}__{lv}"] = F.when(v == F.lit(float("inf")), F.lit(0.0)).otherwise(v)
    names = list(raw)
    wide = p.select(*KEY, *[raw[n].alias(n) for n in names])
    means = TR.fit_means(wide.where(F.col("source") == "train"), names)

    def fill(n: str) -> Column:
        c = F.col(n)
        bad = c.isNull() | F.isnan(c)
        return F.when(bad, F.lit(means[n])).otherwise(c) if means[n] is not None else F.when(~bad, c)

    return wide.select(*KEY, *[fill(n).alias(n) for n in names])


def spectral_indices_by_level(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-three indices at each of ten quantile levels, one row per parcel, level and index."""
    wide = spectral_indices_by_level_wide(spark, root)
    entries = [
        F.struct(F.lit(lv).alias("level"), F.lit(name).alias("index_name"), F.col(f"{name}__{lv}").alias("value"))
        for lv in INDEX_LEVELS
        for name in SP.LEVEL_INDEX_NAMES
    ]
    return wide.select(*KEY, F.explode(F.array(*entries)).alias("_e")).select(*KEY, "_e.*")


def index_family_means(spark: SparkSession, root: str) -> DataFrame:
    """Each per-level index family replaced by its mean over the levels (finite values only)."""
    wide = spectral_indices_by_level_wide(spark, root)

    def family_mean(name: str) -> Column:
        vals = [F.col(f"{name}__{lv}") for lv in INDEX_LEVELS]
        finite = F.filter(F.array(*vals), lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
        total = F.aggregate(finite, F.lit(0.0), lambda acc, v: acc + v)
        return F.when(F.size(finite) > 0, total / F.size(finite))

    entries = [F.struct(F.lit(n).alias("index_name"), family_mean(n).alias("mean_value")) for n in SP.LEVEL_INDEX_NAMES]
    return wide.select(*KEY, F.explode(F.array(*entries)).alias("_e")).select(*KEY, "_e.*")


# ---------------------------------------------------------------------------
# Coordinates
# ---------------------------------------------------------------------------


def _train_origin(p: DataFrame) -> tuple[float, float]:
    row = p.where(F.col("source") == "train").agg(F.avg("X"), F.avg("Y")).first()
    return row[0], row[1]


def _rotations(ox: float, oy: float) -> dict[str, Column]:
    x, y = F.col("X").cast("double"), F.col("Y").cast("double")
    out = {}
    for deg in (90, 180):
        rx, ry = G.rotate(x, y, F.lit(ox), F.lit(oy), deg)
        out[f"x_rot_{deg}"], out[f"y_rot_{deg}"] = rx, ry
    return out


def rotate_points(spark: SparkSession, root: str) -> DataFrame:
    """Raw positions rotated by 90 and 180 degrees about the mean training position."""
    p = all_parcels(spark, root)
    r = _rotations(*_train_origin(p))
    return p.select(*KEY, *[r[k].alias(k) for k in ("x_rot_90", "y_rot_90", "x_rot_180", "y_rot_180")])


def _sphere(a: str, b: str) -> dict[str, Column]:
    gx, gy, gz = G.sphere_embedding(F.col(a).cast("double"), F.col(b).cast("double"))
    return {"GEO_X": gx, "GEO_Y": gy, "GEO_Z": gz}


def sphere_embedding(spark: SparkSession, root: str, a: str = "X", b: str = "Y") -> DataFrame:
    """Unit-sphere embedding of two angle columns taken as radians."""
    p = train_parcels(spark, root)
    s = _sphere(a, b)
    return p.select("ID", *[s[k].alias(k) for k in ("GEO_X", "GEO_Y", "GEO_Z")])


def coordinate_bundle(spark: SparkSession, root: str) -> DataFrame:
    """Sphere embedding, rotations about the training mean, and squares and product of raw positions."""
    p = all_parcels(spark, root)
    s = _sphere("X", "Y")
    r = _rotations(*_train_origin(p))
    x, y = F.col("X").cast("double"), F.col("Y").cast("double")
    extra = {"lat_2": x * x, "lon_2": y * y, "latxlon": x * y}
    cols = {**s, **r, **extra}
    order = ["GEO_X", "GEO_Y", "GEO_Z", "x_rot_90", "y_rot_90", "x_rot_180", "y_rot_180", "lat_2", "lon_2", "latxlon"]
    return p.select(*KEY, *[cols[k].alias(k) for k in order])


# ---------------------------------------------------------------------------
# Scalers, imputation and components
# ---------------------------------------------------------------------------


def zscore_scale(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Columns standardised with the training mean and population deviation."""
    columns = columns or SCALED_COLUMNS
    p = all_parcels(spark, root)
    stats = TR.fit_mean_std(p.where(F.col("source") == "train"), columns)
    return p.select(*KEY, *[TR.z_score(stats, c).alias(f"z_{c}") for c in columns])


def minmax_scale(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Columns scaled to the training range, unclipped for scoring rows."""
    columns = columns or SCALED_COLUMNS
    p = all_parcels(spark, root)
    stats = TR.fit_min_max(p.where(F.col("source") == "train"), columns)
    return p.select(*KEY, *[TR.min_max(stats, c).alias(f"mm_{c}") for c in columns])


def imputed_columns(keep_floors_missing: bool = False) -> list[str]:
    return quantile_columns() + ([] if keep_floors_missing else ["MAXBUILDINGFLOOR"])


def mean_impute(spark: SparkSession, root: str, keep_floors_missing: bool = False) -> DataFrame:
    """The training mean for every missing numeric cell, one row per filled cell."""
    columns = imputed_columns(keep_floors_missing)
    p = all_parcels(spark, root)
    means = TR.fit_means(p.where(F.col("source") == "train"), columns)
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("_missing"), F.lit(means[c]).cast("double").alias("value"))
        for c in columns
    ]
    long = p.select(*KEY, F.explode(F.array(*cells)).alias("_c")).select(*KEY, "_c.*")
    return long.where(F.col("_missing")).drop("_missing")


def _pca_scores(spark: SparkSession, root: str, columns: list[str], prefix: str, impute: bool) -> DataFrame:
    p = all_parcels(spark, root)
    train = p.where(F.col("source") == "train")
    means = TR.fit_means(train, columns) if impute else None
    pcs = TR.fit_pca(train, columns, 3, impute=means)
    scores = pcs.scores(impute=means)
    return p.select(*KEY, *[s.alias(f"{prefix}_{i + 1}") for i, s in enumerate(scores)])


def band_pca(spark: SparkSession, root: str) -> DataFrame:
    """First three principal components of the 44 band quantiles (mean-imputed, centred)."""
    return _pca_scores(spark, root, quantile_columns(), "pca_color", impute=True)


def shape_pca(spark: SparkSession, root: str) -> DataFrame:
    """First three principal components of the four shape descriptors (centred)."""
    return _pca_scores(spark, root, list(SHAPE_COLUMNS), "pca_geom", impute=False)
