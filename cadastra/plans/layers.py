"""Map-layer preparation: projection, representative points, areas, parsing.

Each function takes ``(spark, root)`` where ``root`` is the folder holding the
tables, and returns a lazy ``DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions import geometry as G
from cadastra.functions.parsing import decimal_or_null
from cadastra.sources.tables import read_table

# Layer CRS codes: UTM 30N on ETRS89 (metres), UTM 30N declared on ED50
# (converted the same way, without a datum shift), and WGS84 degrees.
METRIC_CRS = ("EPSG:25830", "EPSG:23030")
DEGREE_CRS = "EPSG:4326"


def _degrees(geom: F.Column, crs: F.Column) -> F.Column:
    """A geometry in degrees whatever its declared CRS."""
    return F.when(crs.isin(*METRIC_CRS), G.reproject_geometry(geom)).otherwise(geom)


def utm_to_lonlat(spark: SparkSession, root: str) -> DataFrame:
    """Point features converted from UTM 30N metres to degrees; non-finite results dropped."""
    pois = read_table(spark, root, "poi_features").where(F.col("geom.kind") == "Point")
    p = F.get(F.get(F.get(F.col("geom.parts"), 0), 0), 0)
    out = pois.select("feature_id", G.utm_to_lonlat(p["x"], p["y"]).alias("_p"))
    out = out.select("feature_id", F.col("_p.x").alias("lon"), F.col("_p.y").alias("lat"))
    return out.where(_finite("lon") & _finite("lat"))


def _finite(c: str) -> F.Column:
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def reproject_layer(spark: SparkSession, root: str) -> DataFrame:
    """Metric area layers with every vertex converted to degrees, structure kept."""
    z = read_table(spark, root, "zone_polygons").where(F.col("crs").isin(*METRIC_CRS))
    return z.select("feature_id", "zone_set", "code", G.reproject_geometry(F.col("geom")).alias("geom"))


def points_of(df: DataFrame, keep: list[str], crs_metric: bool = True) -> DataFrame:
    """One representative point per feature (see ``representative_point``), in degrees."""
    rp = G.representative_point(F.col("geom"))
    out = df.where(F.col("geom").isNotNull()).select(*keep, rp.alias("_m"))
    if crs_metric:
        out = out.select(*keep, G.utm_to_lonlat(F.col("_m.x"), F.col("_m.y")).alias("_d"))
    else:
        out = out.select(*keep, F.col("_m").alias("_d"))
    return out.select(*keep, F.col("_d.x").alias("lon"), F.col("_d.y").alias("lat")).where(
        F.col("lon").isNotNull() & F.col("lat").isNotNull()
    )


def feature_points(spark: SparkSession, root: str) -> DataFrame:
    """Every point of interest reduced to one point in degrees, attributes kept."""
    pois = read_table(spark, root, "poi_features")
    return points_of(pois, ["feature_id", "layer", "name"])


def polygon_areas(spark: SparkSession, root: str) -> DataFrame:
    """Planar area of each postal zone row in square degrees, net of holes."""
    z = read_table(spark, root, "zone_polygons").where(F.col("zone_set") == "postal")
    return z.select("feature_id", "code", G.geometry_area(F.col("geom")).alias("area"))


def postal_area(spark: SparkSession, root: str) -> DataFrame:
    """Total area per postal code over every row carrying it."""
    areas = polygon_areas(spark, root).where(F.col("code").isNotNull())
    return areas.groupBy(F.col("code").alias("CODIGO_POSTAL")).agg(F.sum("area").alias("area_cod_postal"))


def parse_traffic_values(spark: SparkSession, root: str) -> DataFrame:
    """Traffic counters with measurements, peak hour and volume read as numbers."""
    t = read_table(spark, root, "traffic_links")
    t = t.where(~F.coalesce(F.col("HP_T") == "-", F.lit(False)) & ~F.coalesce(F.col("VALOR_HP_T") == "-", F.lit(False)))
    return t.select(
        "feature_id",
        decimal_or_null(F.col("HP_T")).alias("hora_punta"),
        decimal_or_null(F.col("VALOR_HP_T")).alias("trafico_hora_punta"),
    )


def traffic_counters(spark: SparkSession, root: str) -> DataFrame:
    """Parsed counters with their geometry in degrees."""
    t = read_table(spark, root, "traffic_links").select("feature_id", "geom")
    return parse_traffic_values(spark, root).join(t, "feature_id")


def filter_brand_stores(spark: SparkSession, root: str, phrase: str = "LUMA") -> DataFrame:
    """Business listings whose label contains ``phrase`` (case-sensitive substring)."""
    pois = read_table(spark, root, "poi_features")
    return pois.where((F.col("layer") == "business_listing") & F.col("name").contains(phrase)).select(
        "feature_id", "name", "geom"
    )


def brand_points(spark: SparkSession, root: str, phrase: str) -> DataFrame:
    stores = filter_brand_stores(spark, root, phrase)
    return points_of(stores, ["feature_id", "name"])


def noise_points(spark: SparkSession, root: str) -> DataFrame:
    """Noise zones reduced to one point each, in degrees, with their level code."""
    z = read_table(spark, root, "zone_polygons").where((F.col("zone_set") == "noise") & F.col("geom").isNotNull())
    return points_of(z, ["feature_id", "code"])


def zones_in_degrees(spark: SparkSession, root: str, zone_set: str) -> DataFrame:
    z = read_table(spark, root, "zone_polygons").where(F.col("zone_set") == zone_set)
    return z.select("feature_id", "code", _degrees(F.col("geom"), F.col("crs")).alias("geom"))


def lines_in_degrees(spark: SparkSession, root: str, line_set: str) -> DataFrame:
    m = read_table(spark, root, "map_lines").where(F.col("line_set") == line_set)
    return m.select("feature_id", "name", "NM_COTA", _degrees(F.col("geom"), F.col("crs")).alias("geom"))


def segments_of(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per segment (``_ax, _ay, _bx, _by``) of each geometry."""
    seg = df.where(F.col("geom").isNotNull()).select(*keep, F.explode(G.geometry_segments(F.col("geom"))).alias("_s"))
    return seg.select(
        *keep,
        F.col("_s.ax").alias("_ax"),
        F.col("_s.ay").alias("_ay"),
        F.col("_s.bx").alias("_bx"),
        F.col("_s.by").alias("_by"),
    )
