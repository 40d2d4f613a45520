"""Statistics fitted on training rows and replayed unchanged on scoring rows.

Each ``fit_*`` runs one aggregation over the training table and returns a
small, picklable object holding the statistics (one number or vector per
column); ``apply`` turns it into Column expressions for any table.  Training
and scoring rows therefore share one code path, and scoring rows never
influence a statistic.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

import numpy as np
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _finite(c: Column) -> Column:
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


@dataclass
class ColumnStats:
    """Per-column statistics with JSON persistence."""

    values: dict[str, dict[str, float | None]] = field(default_factory=dict)

    def save(self, path: str, spark) -> None:
        spark.createDataFrame([(json.dumps(asdict(self)),)], "stats string").write.mode("overwrite").text(path)

    @classmethod
    def load(cls, path: str, spark) -> "ColumnStats":
        return cls(**json.loads(spark.read.text(path).first()[0]))


def fit_min_max(train: DataFrame, columns: list[str]) -> ColumnStats:
    row = train.agg(
        *[F.min(_finite(F.col(c).cast("double"))).alias(f"min_{c}") for c in columns],
        *[F.max(_finite(F.col(c).cast("double"))).alias(f"max_{c}") for c in columns],
    ).first()
    return ColumnStats({c: {"min": row[f"min_{c}"], "max": row[f"max_{c}"]} for c in columns})


def min_max(stats: ColumnStats, column: str, value: Column | None = None) -> Column:
    """(v - min) / (max - min), 0 for a constant column, unclipped outside the range."""
    s = stats.values[column]
    v = (F.col(column) if value is None else value).cast("double")
    lo, hi = s["min"], s["max"]
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(lo)) / F.lit(hi - lo)


def fit_mean_std(train: DataFrame, columns: list[str]) -> ColumnStats:
    row = train.agg(
        *[F.avg(_finite(F.col(c).cast("double"))).alias(f"mean_{c}") for c in columns],
        *[F.stddev_pop(_finite(F.col(c).cast("double"))).alias(f"std_{c}") for c in columns],
    ).first()
    return ColumnStats({c: {"mean": row[f"mean_{c}"], "std": row[f"std_{c}"]} for c in columns})


def z_score(stats: ColumnStats, column: str, value: Column | None = None) -> Column:
    """(v - mean) / population deviation; 0 when the deviation is 0."""
    s = stats.values[column]
    v = (F.col(column) if value is None else value).cast("double")
    if s["mean"] is None:
        return F.lit(None).cast("double")
    if not s["std"]:
        return F.when(v.isNotNull(), F.lit(0.0))
    return (v - F.lit(s["mean"])) / F.lit(s["std"])


def fit_means(train: DataFrame, columns: list[str]) -> dict[str, float | None]:
    row = train.agg(*[F.avg(_finite(F.col(c).cast("double"))).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


@dataclass
class PrincipalComponents:
    """Training means and leading unit eigenvectors of the training covariance."""

    columns: list[str]
    means: list[float]
    components: list[list[float]]

    def scores(self, impute: dict[str, float | None] | None = None) -> list[Column]:
        centred = []
        for c, m in zip(self.columns, self.means):
            v = F.col(c).cast("double")
            if impute is not None and impute.get(c) is not None:
                v = F.coalesce(v, F.lit(impute[c]))
            centred.append(v - F.lit(m))
        out = []
        for comp in self.components:
            expr = F.lit(0.0)
            for w, x in zip(comp, centred):
                expr = expr + F.lit(float(w)) * x
            out.append(expr)
        return out


def fit_pca(train: DataFrame, columns: list[str], k: int, impute: dict[str, float | None] | None = None) -> PrincipalComponents:
    """Principal components of the (imputed) columns, centred, not scaled.

    MLlib sums the covariance of whole vectors.  Each component is signed so that
    its entry of largest magnitude is positive.
    """
    vals = []
    for c in columns:
        v = F.col(c).cast("double")
        if impute is not None and impute.get(c) is not None:
            v = F.coalesce(v, F.lit(impute[c]))
        vals.append(v)
    rows = train.select(*[v.alias(f"_v{i}") for i, v in enumerate(vals)]).dropna()
    mean_row = rows.agg(*[F.avg(f"_v{i}").alias(f"m{i}") for i in range(len(columns))]).first()
    means = [mean_row[f"m{i}"] for i in range(len(columns))]
    vectors = VectorAssembler(inputCols=rows.columns, outputCol="_x").transform(rows).select("_x")
    comps = []
    for vec in PCA(k=k, inputCol="_x", outputCol="_y").fit(vectors).pc.toArray().T:
        if vec[np.argmax(np.abs(vec))] < 0:
            vec = -vec
        comps.append([float(x) for x in vec])
    return PrincipalComponents(list(columns), [float(m) for m in means], comps)
