"""Parcel enrichment against map layers and census figures.

Every job works on the distinct parcels of both files (``source`` = 'train' or
'score'), georeferenced from the control points, and returns one row per
parcel (or per parcel and layer).  The spatial work goes through the grid
joins of ``cadastra.operators.spatial``; dimension tables join by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.functions.parsing import decimal_or_null, decimal_without_commas, normalise_postal_code
from cadastra.operators import spatial as S
from cadastra.operators.georef import fit_georeference, georeference, residuals
from cadastra.plans import layers as L
from cadastra.session import save_shared
from cadastra.sources.tables import all_parcels, read_table, train_parcels
from cadastra.sources.triples import extract_bus_stops

KEY = ["source", "ID"]
# Degrees per kilometre used by every box: 1/85 of longitude, 1/111 of latitude.
LON_PER_KM = 1 / 85
LAT_PER_KM = 1 / 111
# Nearest-noise cutoff, in squared degrees, and the default labels.
NOISE_CUTOFF_D2 = 0.0016
NOISE_DEFAULT = "ruido_No_Registrado"
METRO_DEFAULT = "no_registrada"
AIR_DEFAULT = "No_Registrada"
# Postal codes without census figures and the neighbouring code used instead.
DEFAULT_POSTAL_REMAP = {"28907": "28903"}
# Census columns delivered as text, and the marital shares delivered as numbers.
CENSUS_TEXT_COLUMNS = [
    "edad_media",
    "p_poblacion_menor_de_18",
    "p_poblacion_mayor_65",
    "media_personas_por_hogar",
    "p_hogares_unipersonales",
    "poblacion_cp",
    "poblacion_municipio",
]
CENSUS_INCOME = "renta_media_por_hogar"
MARITAL_SHARES = ["p_solteros", "p_casados", "p_viudos", "p_separados", "p_divorciados"]
CENSUS_COLUMNS = CENSUS_TEXT_COLUMNS + [CENSUS_INCOME] + MARITAL_SHARES
# Donor rules: (recipient, donor, columns); None means "the sparse columns".
DONOR_RULES = [("28907", "28903", None), ("28524", "28522", MARITAL_SHARES)]
DONOR_NULL_THRESHOLD = 20


# ---------------------------------------------------------------------------
# Georeferencing
# ---------------------------------------------------------------------------


def georeferenced_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parcels of both files with lat, lon and landmark distances."""
    fit = fit_georeference(read_table(spark, root, "control_points"))
    return georeference(all_parcels(spark, root), fit)


def georeference_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Degrees for every parcel from the least-squares fit on control points."""
    g = georeferenced_parcels(spark, root)
    return g.select("source", "ID", "lat", "lon", "dist_eucl_sol", "dist_taxi_sol", "CLASE")


def control_point_fit(spark: SparkSession, root: str) -> DataFrame:
    """The fitted georeferencing coefficients, one row per target and term."""
    fit = fit_georeference(read_table(spark, root, "control_points"))
    return spark.createDataFrame(fit.raw_coefficients(), "target string, term string, coefficient double")


def control_point_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Fitted values and residuals of both models at each control point."""
    cp = read_table(spark, root, "control_points")
    return residuals(cp, fit_georeference(cp))


def write_georeferenced(spark: SparkSession, root: str, out: str) -> None:
    """Write ``<out>/train`` and ``<out>/score``: raw columns plus lat, lon and distances."""
    g = georeferenced_parcels(spark, root)
    for source in ("train", "score"):
        part = g.where(F.col("source") == source).drop("source")
        if source == "score":
            part = part.drop("CLASE")
        part.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{source}")


def _positions(spark: SparkSession, root: str, parcels: DataFrame | None = None) -> DataFrame:
    """Positions of the given georeferenced parcels, by default of both files."""
    return (georeferenced_parcels(spark, root) if parcels is None else parcels).select("source", "ID", "lon", "lat")


# ---------------------------------------------------------------------------
# Range counts
# ---------------------------------------------------------------------------


def _layer_names(df: DataFrame, column: str = "layer", limit: int = 100_000) -> list[str]:
    """Distinct layer names (a small, bounded vocabulary)."""
    names = [r[0] for r in df.select(column).distinct().limit(limit + 1).collect()]
    if len(names) > limit:
        raise ValueError(f"more than {limit} distinct values in {column}")
    return sorted(n for n in names if n is not None)


def poi_counts_2km(spark: SparkSession, root: str, radius_km: float = 2.0, parcels: DataFrame | None = None) -> DataFrame:
    """Per parcel and layer, the points of interest in the closed box of ``radius_km``."""
    names = _layer_names(read_table(spark, root, "poi_features"))
    return layer_counts(_positions(spark, root, parcels), L.feature_points(spark, root), KEY, names, radius_km)


def layer_counts(positions: DataFrame, points: DataFrame, key: list[str], names: list[str], radius_km: float = 2.0) -> DataFrame:
    """Per position and layer of ``names``, the points in the closed box of ``radius_km``; 0 where there are none."""
    layers = F.lit(names) if names else F.array().cast("array<string>")
    number = F.nullif(F.array_position(layers, F.col("layer")), F.lit(0)) - 1
    counts = S.box_counts(
        positions, points, key, radius_km * LON_PER_KM, radius_km * LAT_PER_KM, group=number, groups=len(names), around="left"
    )
    out = counts.select(*key, "counts", F.posexplode(layers).alias("_at", "layer"))
    return out.select(*key, "layer", F.coalesce(F.get("counts", F.col("_at")), F.lit(0)).cast("long").alias("n"))


def bus_stops_2km(spark: SparkSession, root: str, radius_km: float = 2.0, parcels: DataFrame | None = None) -> DataFrame:
    """Per parcel, the bus-stop positions of both networks in the closed box."""
    parcels = _positions(spark, root, parcels)
    stops = extract_bus_stops(spark, root)
    counts = S.box_count(parcels, stops, KEY, radius_km * LON_PER_KM, radius_km * LAT_PER_KM, around="left")
    return counts.withColumnRenamed("n", "paradas_bus")


def point_density(spark: SparkSession, root: str, radius_km: float = 5.0) -> DataFrame:
    """Share of all training parcels inside the closed box around each parcel."""
    parcels = save_shared(_positions(spark, root), "parcel-positions")
    train = parcels.where(F.col("source") == "train")
    total = train.count()
    counts = S.box_count(
        parcels, train, KEY, radius_km * LON_PER_KM, radius_km * LAT_PER_KM, around="left"
    )
    return counts.select(*KEY, F.col("n").alias("k")).select(*KEY, "k", F.try_divide(F.col("k").cast("double"), F.lit(float(total))).alias("density"))


# ---------------------------------------------------------------------------
# Nearest features
# ---------------------------------------------------------------------------

TRANSIT_LAYERS = ("metro_entrances", "rail_stations")


def _bus_stop_points(spark: SparkSession, root: str) -> DataFrame:
    stops = extract_bus_stops(spark, root)
    return stops.withColumn("stop_id", F.xxhash64("network", "subject", "predicate", "object"))


def nearest_transit(spark: SparkSession, root: str, parcels: DataFrame | None = None) -> DataFrame:
    """Nearest metro/rail access (id and squared distance) and squared distance to the nearest bus stop."""
    parcels = _positions(spark, root, parcels)
    transit = L.feature_points(spark, root).where(F.col("layer").isin(*TRANSIT_LAYERS))
    t = S.nearest(parcels, S.point_segments(transit), KEY, "feature_id", distance_name="distance_to_transporte")
    b = S.nearest(parcels, S.point_segments(_bus_stop_points(spark, root)), KEY, "stop_id", distance_name="distance_to_bus")
    return t.join(b.select(*KEY, "distance_to_bus"), KEY).select(
        *KEY, F.col("feature_id").alias("transit_feature_id"), "distance_to_transporte", "distance_to_bus"
    )


def nearest_brand_store(spark: SparkSession, root: str, brand: str = "LUMA", home_line: str = "LUMA HOME", parcels: DataFrame | None = None) -> DataFrame:
    """Squared distance to the nearest store of a brand and of its home line."""
    parcels = _positions(spark, root, parcels)
    a = S.nearest(parcels, S.point_segments(L.brand_points(spark, root, brand)), KEY, "feature_id", distance_name="dist_closest_brand")
    b = S.nearest(parcels, S.point_segments(L.brand_points(spark, root, home_line)), KEY, "feature_id", distance_name="dist_closest_brand_home")
    return a.select(*KEY, "dist_closest_brand").join(b.select(*KEY, "dist_closest_brand_home"), KEY)


def noise_label(spark: SparkSession, root: str, parcels: DataFrame | None = None) -> DataFrame:
    """Noise level of the nearest noise zone when within the cutoff, else the default label."""
    parcels = _positions(spark, root, parcels)
    near = S.nearest(parcels, S.point_segments(L.noise_points(spark, root)), KEY, "feature_id", payload=["code"], distance_name="distancias_al_ruido")
    ruido = F.when(F.col("distancias_al_ruido") <= F.lit(NOISE_CUTOFF_D2), F.col("code")).otherwise(F.lit(NOISE_DEFAULT))
    return near.select(*KEY, ruido.alias("ruido"), "distancias_al_ruido")


def nearest_traffic(spark: SparkSession, root: str, parcels: DataFrame | None = None) -> DataFrame:
    """Peak hour and volume of the nearest traffic counter and the true distance to it."""
    parcels = _positions(spark, root, parcels)
    segs = L.segments_of(L.traffic_counters(spark, root), ["feature_id", "hora_punta", "trafico_hora_punta"])
    near = S.nearest(parcels, segs, KEY, "feature_id", payload=["hora_punta", "trafico_hora_punta"], metric="d", distance_name="distance_trafico")
    return near.select(*KEY, "hora_punta", "trafico_hora_punta", "distance_trafico")


def altitude_from_contours(spark: SparkSession, root: str, parcels: DataFrame | None = None) -> DataFrame:
    """Elevation of the nearest contour line."""
    parcels = _positions(spark, root, parcels)
    segs = L.segments_of(L.lines_in_degrees(spark, root, "contour"), ["feature_id", "NM_COTA"])
    near = S.nearest(parcels, segs, KEY, "feature_id", payload=["NM_COTA"], metric="d", distance_name="_d")
    return near.select(*KEY, F.col("NM_COTA").alias("ALTITUD"))


ROADS = (("Ring Inner", "distance_ring_inner"), ("Ring Outer", "distance_ring_outer"), ("Boulevard", "distance_boulevard"))


def distance_to_roads(spark: SparkSession, root: str, parcels: DataFrame | None = None) -> DataFrame:
    """Planar distance in degrees to each named road (its first row by feature_id)."""
    parcels = _positions(spark, root, parcels)
    roads = L.lines_in_degrees(spark, root, "road")
    out = parcels.select(*KEY)
    for name, column in ROADS:
        first = roads.where(F.col("name") == name)
        first_id = first.agg(F.min("feature_id")).first()[0]
        segs = L.segments_of(first.where(F.col("feature_id") == F.lit(first_id)), ["feature_id"])
        near = S.nearest(parcels, segs, KEY, "feature_id", metric="d", distance_name=column)
        out = out.join(near.select(*KEY, column), KEY)
    return out


# ---------------------------------------------------------------------------
# Containment
# ---------------------------------------------------------------------------


def zone_labels(spark: SparkSession, root: str, parcels: DataFrame | None = None) -> DataFrame:
    """Metropolitan and air-quality zone of each parcel, defaults outside all zones."""
    parcels = _positions(spark, root, parcels)

    def label(zone_set: str, name: str, outside: str) -> DataFrame:
        # the code is wrapped, so that a zone without one differs from no zone
        zones = L.zones_in_degrees(spark, root, zone_set).withColumn("code", F.struct("code"))
        found = S.containing(parcels, zones, KEY, "code")
        return found.select(*KEY, F.when(F.col("code").isNull(), outside).otherwise(F.col("code.code")).alias(name))

    return label("metro", "ZONA_METROPOLITANA", METRO_DEFAULT).join(label("air", "CALIDAD_AIRE", AIR_DEFAULT), KEY)


def _postal_codes(spark: SparkSession, root: str, points: DataFrame, key: list[str]) -> DataFrame:
    zones = L.zones_in_degrees(spark, root, "postal")
    return S.containing(points, zones, key, "code").withColumnRenamed("code", "CODIGO_POSTAL")


def postal_code_lookup(spark: SparkSession, root: str, parcels: DataFrame | None = None) -> DataFrame:
    """Postal code of the zone containing each parcel (NULL in gaps)."""
    return _postal_codes(spark, root, _positions(spark, root, parcels), KEY)


def remap_codes(df: DataFrame, mapping: dict[str, str], column: str = "CODIGO_POSTAL") -> DataFrame:
    """Replace codes equal to a mapping key by its value, once."""
    if not mapping:
        return df
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(column, F.coalesce(F.try_element_at(m, F.col(column)), F.col(column)))


def remap_postal_codes(spark: SparkSession, root: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Training parcels' postal codes, with codes lacking census data remapped."""
    mapping = DEFAULT_POSTAL_REMAP if mapping is None else mapping
    codes = postal_code_lookup(spark, root).where(F.col("source") == "train")
    return remap_codes(codes, mapping).select("ID", "CODIGO_POSTAL")


def pois_per_postal_code(spark: SparkSession, root: str) -> DataFrame:
    """Points of interest per layer and postal code (NULL code for points in no zone)."""
    pts = L.feature_points(spark, root)
    coded = _postal_codes(spark, root, pts, ["feature_id"])
    return (
        pts.select("feature_id", "layer")
        .join(coded, "feature_id")
        .groupBy("layer", "CODIGO_POSTAL")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# ---------------------------------------------------------------------------
# Census
# ---------------------------------------------------------------------------


def complete_census_rows(spark: SparkSession, root: str) -> DataFrame:
    """Census rows with no NULL in any column."""
    c = read_table(spark, root, "census_postal")
    return c.dropna(how="any").select("src_line", "CODIGO_POSTAL")


def clean_census_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Census figures read as numbers: junk becomes NULL, income loses its commas."""
    c = read_table(spark, root, "census_postal").dropDuplicates(["src_line"])
    return c.select(
        "src_line",
        normalise_postal_code(F.col("CODIGO_POSTAL")).alias("CODIGO_POSTAL"),
        *[decimal_or_null(F.col(col)).alias(col) for col in CENSUS_TEXT_COLUMNS],
        decimal_without_commas(F.col(CENSUS_INCOME)).alias(CENSUS_INCOME),
    )


def census_first_rows(spark: SparkSession, root: str) -> DataFrame:
    """One census row per normalised postal code: the earliest line of the file."""
    c = read_table(spark, root, "census_postal")
    return c.groupBy(normalise_postal_code(F.col("CODIGO_POSTAL")).alias("CODIGO_POSTAL")).agg(
        F.min("src_line").alias("src_line")
    )


def census_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned census figures of the first row of each normalised code."""
    first = census_first_rows(spark, root)
    clean = clean_census_numbers(spark, root).drop("CODIGO_POSTAL")
    shares = read_table(spark, root, "census_postal").dropDuplicates(["src_line"]).select("src_line", *MARITAL_SHARES)
    return first.join(clean, "src_line").join(shares, "src_line").select("CODIGO_POSTAL", *CENSUS_COLUMNS)


def census_join(spark: SparkSession, root: str, mapping: dict[str, str] | None = None) -> DataFrame:
    """Census figures attached to each parcel through its remapped postal code."""
    mapping = DEFAULT_POSTAL_REMAP if mapping is None else mapping
    codes = remap_codes(postal_code_lookup(spark, root), mapping)
    census = census_by_code(spark, root)
    return codes.join(census, "CODIGO_POSTAL", "left").select(*KEY, "CODIGO_POSTAL", *CENSUS_COLUMNS)


def census_donor_fill(spark: SparkSession, root: str) -> DataFrame:
    """Census gaps of recipient codes filled with a donor code's figures.

    Rule 1 fills every sparse column (more than 20 NULLs among the source's
    rows) of a recipient row with a NULL in any of them; rule 2 overwrites the
    marital shares outright.  Sparse columns are found per source.
    """
    joined = census_join(spark, root)
    census = census_by_code(spark, root)
    null_counts = joined.groupBy("source").agg(
        *[F.sum(F.col(c).isNull().cast("int")).alias(c) for c in CENSUS_COLUMNS]
    ).collect()
    sparse = {r["source"]: [c for c in CENSUS_COLUMNS if (r[c] or 0) > DONOR_NULL_THRESHOLD] for r in null_counts}

    donor_key = F.lit(None).cast("string")
    for recipient, donor, _ in DONOR_RULES:
        donor_key = F.when(F.col("CODIGO_POSTAL") == recipient, F.lit(donor)).otherwise(donor_key)
    donors = census.select(F.col("CODIGO_POSTAL").alias("_donor"), *[F.col(c).alias(f"_d_{c}") for c in CENSUS_COLUMNS])
    out = joined.withColumn("_donor", donor_key).join(donors, "_donor", "left")

    cols = {}
    for c in CENSUS_COLUMNS:
        expr = F.col(c)
        for recipient, _, columns in DONOR_RULES:
            is_rec = F.col("CODIGO_POSTAL") == recipient
            if columns is None:
                per_source = None
                for source, fill in sparse.items():
                    if c in fill and fill:
                        any_null = F.lit(False)
                        for f in fill:
                            any_null = any_null | F.col(f).isNull()
                        cond = (F.col("source") == source) & is_rec & any_null
                        per_source = cond if per_source is None else (per_source | cond)
                if per_source is not None:
                    expr = F.when(per_source, F.col(f"_d_{c}")).otherwise(expr)
            elif c in columns:
                expr = F.when(is_rec, F.col(f"_d_{c}")).otherwise(expr)
        cols[c] = expr
    return out.select(*KEY, "CODIGO_POSTAL", *[cols[c].alias(c) for c in CENSUS_COLUMNS])


def unmatched_postal_codes(spark: SparkSession, root: str) -> DataFrame:
    """Postal codes found for parcels that have no census row, with their parcel counts."""
    codes = postal_code_lookup(spark, root).where(F.col("CODIGO_POSTAL").isNotNull())
    census = census_first_rows(spark, root).select("CODIGO_POSTAL")
    return codes.join(census, "CODIGO_POSTAL", "left_anti").groupBy("CODIGO_POSTAL").agg(
        F.count(F.lit(1)).alias("n_parcels")
    )


def population_density(spark: SparkSession, root: str) -> DataFrame:
    """Population of the parcel's postal zone per unit of its area."""
    codes = postal_code_lookup(spark, root)
    area = L.postal_area(spark, root)
    pop = census_join(spark, root).select(*KEY, "poblacion_cp")
    out = codes.join(area, "CODIGO_POSTAL", "left").join(pop, KEY)
    dens = F.when(F.col("area_cod_postal") != 0, F.col("poblacion_cp") / F.col("area_cod_postal"))
    return out.select(*KEY, dens.alias("densidad_poblacion"))
