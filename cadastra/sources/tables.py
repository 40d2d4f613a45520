"""Readers for the parcel, layer and dimension tables.

Every table is one Parquet dataset named ``<root>/<name>.parquet``.  Parcel
tables are read against a declared schema so that a renamed or retyped column
fails fast instead of silently producing nulls further down the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Image bands as they appear in the quantile column names, and the eleven
# quantile levels from minimum (0_0) to maximum (1_0).
BANDS = ("R_4", "G_3", "B_2", "NIR_8")
BAND_NAMES = {"R_4": "R", "G_3": "G", "B_2": "B", "NIR_8": "NIR"}
LEVELS = ("0_0", "0_1", "0_2", "0_3", "0_4", "0_5", "0_6", "0_7", "0_8", "0_9", "1_0")
SHAPE_COLUMNS = ("GEOM_R1", "GEOM_R2", "GEOM_R3", "GEOM_R4")

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(POINT)))),
    ]
)


def quantile_columns() -> list[str]:
    """The 44 band quantile columns in table order."""
    return [f"Q_{b}_{lv}" for b in BANDS for lv in LEVELS]


def _parcel_fields(labelled: bool) -> list[T.StructField]:
    fields = [
        T.StructField("ID", T.StringType()),
        T.StructField("X", T.LongType()),
        T.StructField("Y", T.LongType()),
    ]
    fields += [T.StructField(c, T.DoubleType()) for c in quantile_columns()]
    fields += [T.StructField("AREA", T.DoubleType())]
    fields += [T.StructField(c, T.DoubleType()) for c in SHAPE_COLUMNS]
    fields += [
        T.StructField("CONTRUCTIONYEAR", T.IntegerType()),
        T.StructField("MAXBUILDINGFLOOR", T.DoubleType()),
        T.StructField("CADASTRALQUALITYID", T.StringType()),
    ]
    if labelled:
        fields.append(T.StructField("CLASE", T.StringType()))
    return fields


PARCELS_TRAIN_SCHEMA = T.StructType(_parcel_fields(True))
PARCELS_SCORE_SCHEMA = T.StructType(_parcel_fields(False))


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def check_schema(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Fail if ``df`` lacks a declared column or types it differently.

    Only the Parquet footer is consulted, so the check costs no data scan.
    Extra columns are allowed; the result keeps the declared columns in order.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in declared.fields])


def read_parcels(spark: SparkSession, root: str, which: str) -> DataFrame:
    """Read ``parcels_train`` or ``parcels_score`` against its declared schema."""
    schema = PARCELS_TRAIN_SCHEMA if which == "train" else PARCELS_SCORE_SCHEMA
    name = f"parcels_{which}"
    return check_schema(read_table(spark, root, name), schema, name)


def distinct_parcels(df: DataFrame, key: str = "ID") -> DataFrame:
    """One row per key.

    Rows sharing a key are exact copies in the delivered files, so keeping any
    one of them is exact; ``dropDuplicates`` on the key alone hashes one column
    instead of the sixty-odd a full ``distinct`` would.
    """
    return df.dropDuplicates([key])


def train_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct labelled parcels."""
    return distinct_parcels(read_parcels(spark, root, "train"))


def score_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unlabelled parcels."""
    return distinct_parcels(read_parcels(spark, root, "score"))


def all_parcels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parcels of both files, tagged ``source`` = 'train' or 'score'.

    An ID found in both files gives one row per file; ``CLASE`` is null for
    scoring rows.
    """
    train = train_parcels(spark, root).withColumn("source", F.lit("train"))
    score = (
        score_parcels(spark, root)
        .withColumn("CLASE", F.lit(None).cast("string"))
        .withColumn("source", F.lit("score"))
    )
    return train.unionByName(score)


def parcel_key() -> list[Column]:
    return [F.col("source"), F.col("ID")]
