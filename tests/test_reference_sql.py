"""Every job that ships reference SQL matches it on the sf0.01 tables."""

import os

import duckdb
import pytest

from cadastra.catalog import job
from cadastra.plans import reference_sql, reference_sql_names
from tests.compare import assert_same_rows
from tests.conftest import data_root

TABLES = [
    "parcels_train", "parcels_score", "control_points", "poi_features", "zone_polygons",
    "map_lines", "traffic_links", "transit_triples", "census_postal",
]


@pytest.fixture(scope="module")
def duck():
    root = data_root("0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, duck, name):
    expected = duck.execute(reference_sql(name)).df()
    actual = job(name)(spark, data_root("0.01"))
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected)
