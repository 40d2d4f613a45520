"""Hand-worked cases for null handling, ties, closed boxes and white space."""

import math

from pyspark.sql import functions as F

from cadastra.functions.parsing import decimal_or_null, normalise_postal_code
from cadastra.operators.spatial import box_count


def test_points_on_the_edge_of_the_box_count(spark):
    left = spark.createDataFrame([(1, 0.1, 0.2)], "id long, lon double, lat double")
    points = [(0.1 + 0.3, 0.2), (0.1 - 0.3, 0.2 - 0.3), (0.1, 0.2 + 0.3), (0.1 + 0.3000001, 0.2), (0.1, 0.2)]
    right = spark.createDataFrame(points, "lon double, lat double")
    assert box_count(left, right, ["id"], 0.3, 0.3, around="left").collect()[0]["n"] == 4


def test_any_white_space_is_trimmed(spark):
    df = spark.createDataFrame([("\t12.5\n", " 28013.0\t")], "a string, b string")
    assert df.select(decimal_or_null(F.col("a")), normalise_postal_code(F.col("b"))).first()[:] == (12.5, "28013")
