"""Jobs over an invented town of four parcels, small enough to work out by hand."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from cadastra.operators.georef import LANDMARK_LAT, LANDMARK_LON, OESTE_X, SUR_Y
from cadastra.operators.spatial import nearest, point_segments
from cadastra.operators.transforms import fit_pca
from cadastra.plans import enrich, labels, layers
from cadastra.sources.tables import GEOMETRY, PARCELS_SCORE_SCHEMA, PARCELS_TRAIN_SCHEMA

# Position of each parcel in thousandths of a degree east and north of 3.05 W, 40.40 N.
PLACES = {"A": (10, 10), "B": (60, 10), "C": (110, 10), "D": (400, 300)}


def raw(east, north):
    """Raw grid position: 1000 units a thousandth of a degree, and a step of 0.01 degrees north in the east half."""
    x = OESTE_X + (east - 50) * 1000
    return x, SUR_Y + (north - (10 if x > OESTE_X else 0)) * 1000 - 500_000


def control_point(east, north):
    x, y = OESTE_X + east * 1000, SUR_Y + north * 1000
    lat = 40.90 + north / 1000 + 0.01 * (x > OESTE_X)
    return f"{east},{north}", x, y, lat, -3.0 + east / 1000


def square(west, south, size):
    ring = [(west, south), (west + size, south), (west + size, south + size), (west, south + size), (west, south)]
    return ("Polygon", [[ring]])


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("town"))

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")

    def parcel(name, schema, **more):
        x, y = raw(*PLACES[name])
        return tuple(({"ID": name, "X": x, "Y": y} | more).get(f.name) for f in schema.fields)

    points = [control_point(e, n) for e, n in ((-90, -70), (-40, 30), (-10, -200), (20, 90), (70, -60), (130, 10), (55, 140))]
    save("control_points", points, "Lugar string, X long, Y long, Lat double, Lon double")
    train = [parcel(n, PARCELS_TRAIN_SCHEMA, CADASTRALQUALITYID=q, CLASE="OFFICES") for n, q in (("A", "1"), ("B", "2"), ("B", "2"), ("C", "C"))]
    save("parcels_train", train, PARCELS_TRAIN_SCHEMA)
    save("parcels_score", [parcel("D", PARCELS_SCORE_SCHEMA, CADASTRALQUALITYID="2")], PARCELS_SCORE_SCHEMA)
    zones = [(1, "postal", "28907", -3.05), (2, "postal", "28524", -3.0), (3, "postal", "28111", -2.95), (4, "metro", "North", -3.05)]
    zones = [(i, kind, code, "EPSG:4326", square(west, 40.39, 0.05)) for i, kind, code, west in zones]
    save("zone_polygons", zones, f"feature_id long, zone_set string, code string, crs string, geom {GEOMETRY.simpleString()}")
    census = [("28903.0", 1, "31,250", 10.0), (" 28524", 2, "n/d", 20.0), ("28522", 3, "9", 30.0), ("28522", 4, "8", 99.0)]
    census = [(c, n, "100", income, *[share] * 5) for c, n, income, share in census]
    texts = ", ".join(f"{c} string" for c in enrich.CENSUS_TEXT_COLUMNS if c != "poblacion_cp")
    shares = ", ".join(f"{c} double" for c in enrich.MARITAL_SHARES)
    census = [(c, n, *["40.5"] * 6, *rest) for c, n, *rest in census]
    save("census_postal", census, f"CODIGO_POSTAL string, src_line int, {texts}, poblacion_cp string, {enrich.CENSUS_INCOME} string, {shares}")
    # on the central meridian of the zone, 3 degrees west, all within 2 km of parcel B or far north of it
    shops = [(1, "business_listing", "LUMA HOME", 4_473_500), (2, "business_listing", "Luma", 4_473_600), (3, "parks", None, 4_473_400), (4, "schools", "S", 4_600_000)]
    shops = [(i, layer, name, "EPSG:25830", ("Point", [[[(500_900.0, float(y))]]])) for i, layer, name, y in shops]
    save("poi_features", shops, f"feature_id long, layer string, name string, crs string, geom {GEOMETRY.simpleString()}")
    return root


def by_id(df, *columns):
    return {r["ID"]: r[columns[0]] if len(columns) == 1 else tuple(r[c] for c in columns) for r in df.collect()}


def test_positions_follow_the_control_points(spark, town):
    got = by_id(enrich.georeference_parcels(spark, town), "lat", "lon", "dist_eucl_sol", "dist_taxi_sol")
    assert got.keys() == PLACES.keys()
    for name, (east, north) in PLACES.items():
        lat, lon = 40.40 + north / 1000, -3.05 + east / 1000
        north_off, east_off = lat - LANDMARK_LAT, lon - LANDMARK_LON
        assert got[name] == pytest.approx((lat, lon, np.hypot(north_off, east_off), north_off + east_off), abs=1e-7)


def test_every_layer_is_counted_for_every_parcel(spark, town):
    got = {(r["ID"], r["layer"]): r["n"] for r in enrich.poi_counts_2km(spark, town).collect()}
    near = {("B", "business_listing"): 2, ("B", "parks"): 1}
    assert got == {(p, layer): near.get((p, layer), 0) for p in PLACES for layer in ("business_listing", "parks", "schools")}


def test_stores_are_found_by_exact_phrase(spark, town):
    assert [r["feature_id"] for r in layers.filter_brand_stores(spark, town).collect()] == [1]


def test_codes_zones_and_defaults(spark, town):
    assert by_id(enrich.postal_code_lookup(spark, town), "CODIGO_POSTAL") == {"A": "28907", "B": "28524", "C": "28111", "D": None}
    assert by_id(enrich.remap_postal_codes(spark, town), "CODIGO_POSTAL") == {"A": "28903", "B": "28524", "C": "28111"}
    zones = by_id(enrich.zone_labels(spark, town), "ZONA_METROPOLITANA", "CALIDAD_AIRE")
    assert zones["A"] == ("North", enrich.AIR_DEFAULT) and zones["B"] == (enrich.METRO_DEFAULT, enrich.AIR_DEFAULT)
    counts = {(r["layer"], r["CODIGO_POSTAL"]): r["n"] for r in enrich.pois_per_postal_code(spark, town).collect()}
    assert counts == {("business_listing", "28524"): 2, ("parks", "28524"): 1, ("schools", None): 1}


def test_census_figures_follow_the_code(spark, town):
    joined = by_id(enrich.census_join(spark, town), enrich.CENSUS_INCOME, "p_viudos", "edad_media")
    assert joined == {"A": (31250.0, 10.0, 40.5), "B": (None, 20.0, 40.5), "C": (None,) * 3, "D": (None,) * 3}
    # the donor's first line in the file replaces the shares of 28524
    assert by_id(enrich.census_donor_fill(spark, town), "p_viudos") == {"A": 10.0, "B": 30.0, "C": None, "D": None}
    missing = {tuple(r) for r in enrich.unmatched_postal_codes(spark, town).collect()}
    assert missing == {("28907", 1), ("28111", 1)}


def test_columns_shared_by_both_tables(spark, town):
    got = {r["name"]: (r["in_train"], r["in_score"], r["kept_position"]) for r in labels.align_train_score_columns(spark, town).collect()}
    shared = sorted(n for n, (t, s, _) in got.items() if t and s)
    assert got["CLASE"] == (True, False, None) and got["CADASTRALQUALITYID_1"] == (True, False, None)
    assert [got[n][2] for n in shared] == list(range(len(shared))) and "CADASTRALQUALITYID_2" in shared


def test_learner_safe_names(spark):
    names = spark.createDataFrame([(0, "a b-c"), (1, "año"), (2, "ok_1")], "position int, original string")
    assert [r["sanitized"] for r in labels.sanitize_names(names).orderBy("position").collect()] == ["a_b_c", "1_not_ascii", "ok_1"]
    with pytest.raises(ValueError):
        labels.sanitize_names(spark.createDataFrame([(0, "a b"), (1, "a-b")], "position int, original string"))


def test_resampled_validation_folds(spark):
    rows = [(str(i), labels.MAJORITY if i % 4 else "OFFICES", i % 3) for i in range(240)]
    folds = spark.createDataFrame(rows, "ID string, CLASE string, fold int")
    out = labels.undersampled_validation_folds_of(folds, fraction=0.25)
    sizes = {tuple(r)[:3]: r["n"] for r in out.groupBy("fold", "role", "CLASE").agg(F.sum("copies").alias("n")).collect()}
    for fold in range(3):
        assert sizes[fold, "train", labels.MAJORITY] == 120 and sizes[fold, "train", "OFFICES"] == 40
        assert sizes[fold, "validation", labels.MAJORITY] == 15 and sizes[fold, "validation", "OFFICES"] == 20


def test_nearest_in_a_dense_block_with_a_far_outlier(spark):
    rng = np.random.default_rng(2)
    points = np.vstack([rng.normal(0, 0.001, (3000, 2)), [[50.0, 50.0]]])
    probes = np.vstack([rng.normal(0, 0.002, (200, 2)), [[40.0, 45.0], [-30.0, 10.0]]])
    right = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "fid long, lon double, lat double")
    left = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(probes)], "id long, lon double, lat double")
    got = {r["id"]: r["fid"] for r in nearest(left, point_segments(right), ["id"], "fid").collect()}
    assert got == {i: int(((points - p) ** 2).sum(1).argmin()) for i, p in enumerate(probes)}


def test_principal_components(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(0, 1, (200, 4)) * [5, 3, 1, 0.2] @ np.linalg.qr(rng.normal(0, 1, (4, 4)))[0] + 100
    fitted = fit_pca(spark.createDataFrame([tuple(map(float, v)) for v in values], "a double, b double, c double, d double"), list("abcd"), 2)
    expected = np.linalg.svd(values - values.mean(0))[2][:2]
    expected *= np.sign(expected[[0, 1], np.abs(expected).argmax(1)])[:, None]
    assert np.allclose(fitted.components, expected) and np.allclose(fitted.means, values.mean(0))
