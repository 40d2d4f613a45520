"""The enriched parcel table: everything that the map layers and the census say about a parcel.

``enrich`` joins all of it to any georeferenced parcels, so parcels that arrive
later get the same columns as those of the delivered files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.plans import enrich as E
from cadastra.plans import layers as L
from cadastra.plans.neighbours import LocationClusters, saved_clusters
from cadastra.session import save_shared, shared_path
from cadastra.sources.tables import read_table

KEY = E.KEY
COLUMNS = [
    *KEY, "CLASE", "lat", "lon", "dist_eucl_sol", "dist_taxi_sol", "paradas_bus", "hora_punta", "trafico_hora_punta", "distance_trafico",
    "poi_counts", "distance_to_transporte", "distance_to_bus", "ruido", "distancias_al_ruido", "cluster", "distance_to_centroid",
    "area_cod_postal", "ZONA_METROPOLITANA", "ALTITUD", "CALIDAD_AIRE", "distance_ring_inner", "distance_ring_outer", "distance_boulevard",
    "dist_closest_brand", "dist_closest_brand_home", "CODIGO_POSTAL", *E.CENSUS_COLUMNS,
]


def enrich(spark: SparkSession, root: str, parcels: DataFrame, clusters: LocationClusters) -> DataFrame:
    """``parcels`` with all enriched columns beside their own; one row per parcel, missing values stay null.

    ``parcels`` are georeferenced, with one row per ``source`` and ``ID``.
    """
    parcels = save_shared(parcels, "georeferenced-parcels")
    counts = E.poi_counts_2km(spark, root, parcels=parcels)
    codes = E.postal_code_lookup(spark, root, parcels).join(L.postal_area(spark, root), "CODIGO_POSTAL", "left")
    found = [
        counts.groupBy(*KEY).agg(F.map_from_entries(F.sort_array(F.collect_list(F.struct("layer", "n")))).alias("poi_counts")),
        E.bus_stops_2km(spark, root, parcels=parcels),
        E.nearest_traffic(spark, root, parcels),
        E.nearest_transit(spark, root, parcels).drop("transit_feature_id"),
        E.nearest_brand_store(spark, root, parcels=parcels),
        E.noise_label(spark, root, parcels),
        E.zone_labels(spark, root, parcels),
        E.altitude_from_contours(spark, root, parcels),
        E.distance_to_roads(spark, root, parcels),
        E.remap_codes(codes, E.DEFAULT_POSTAL_REMAP).join(E.census_by_code(spark, root), "CODIGO_POSTAL", "left"),
    ]
    enriched = clusters.transform(parcels)
    for columns in found:
        enriched = enriched.join(columns, KEY, "left")
    return enriched


def write_enriched(enriched: DataFrame, out: str) -> None:
    """Write ``train`` and ``score`` as comma-separated text with a header, a column per layer in place of the map.

    ``missing_values`` beside them counts the nulls of each column per file.
    """
    layers = sorted(r[0] for r in enriched.select(F.explode(F.map_keys("poi_counts"))).distinct().collect())
    plain = [F.col(c) for c in enriched.columns if c != "poi_counts"]
    wide = enriched.select(*plain, *(F.col("poi_counts")[name].alias(name) for name in layers))
    for source in ("train", "score"):
        part = wide.where(F.col("source") == source).drop("source", *(["CLASE"] if source == "score" else []))
        part.write.option("header", True).csv(f"{out}/{source}")
    missing = wide.groupBy("source").agg(*(F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in wide.columns if c != "source"))
    missing.write.option("header", True).csv(f"{out}/missing_values")


def enrich_parcels(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The enriched table of both parcel files.

    Text files, the report of missing values and that of postal codes without
    census figures are written below ``out``, by default a new shared folder.
    """
    out = out or shared_path(spark, "enriched-parcels")
    table = save_shared(enrich(spark, root, E.georeferenced_parcels(spark, root), saved_clusters(spark, root)), "enriched")
    write_enriched(table, out)
    known = E.census_first_rows(spark, root).select("CODIGO_POSTAL")
    unknown = table.where(F.col("CODIGO_POSTAL").isNotNull()).join(known, "CODIGO_POSTAL", "left_anti")
    unknown.groupBy("CODIGO_POSTAL").count().write.option("header", True).csv(f"{out}/postal_codes_without_census")
    return table.select(*COLUMNS)
