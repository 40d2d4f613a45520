"""Cleaning, categorical encodings, class statistics, metrics and sampling jobs.

All jobs read the distinct parcels (exact repeated rows collapse on ``ID``).
Small vocabularies (class labels, quality grades, zone names) are the only
things ever sorted globally; row-level work stays partitioned.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cadastra.operators import sampling as SA
from cadastra.session import save_shared
from cadastra.sources.tables import (
    BAND_NAMES,
    BANDS,
    LEVELS,
    all_parcels,
    read_parcels,
    score_parcels,
    train_parcels,
)

LABEL = "CLASE"
MAJORITY = "RESIDENTIAL"
QUALITY = "CADASTRALQUALITYID"
MISSING_SUFFIX = "_Ausente"
# Cadastral quality grade -> ordinal number, best grade highest (no grade gives 5).
QUALITY_CODES = {
    "A": 12, "B": 11, "C": 10,
    "1": 9, "2": 8, "3": 7, "4": 6,
    "5": 4, "6": 3, "7": 2, "8": 1, "9": 0,
}
FLOOR_RANGE = (0.0, 25.0)
QUALITY_RANGE = (0.0, 12.0)
MISSING_THRESHOLD = 20


# ---------------------------------------------------------------------------
# Cleaning
# ---------------------------------------------------------------------------


def fill_missing_categories(spark: SparkSession, root: str, column: str = QUALITY) -> DataFrame:
    """Missing categorical values replaced by '<column>_Ausente'."""
    p = train_parcels(spark, root)
    return p.select("ID", F.coalesce(F.col(column), F.lit(column + MISSING_SUFFIX)).alias(column))


def quality_code(c: Column) -> Column:
    """Ordinal quality of a grade ('5' and '5.0' alike); unknown grades raise."""
    grade = F.regexp_replace(c, r"^([1-9])\.0$", "$1")
    m = F.create_map(*[x for k, v in QUALITY_CODES.items() for x in (F.lit(k), F.lit(float(v)))])
    code = F.try_element_at(m, grade)
    return F.when(c.isNull(), F.lit(None).cast("double")).when(code.isNotNull(), code).otherwise(
        F.raise_error(F.concat(F.lit("unknown cadastral quality grade: "), c)).cast("double")
    )


def recode_cadastral_quality(spark: SparkSession, root: str) -> DataFrame:
    """Cadastral quality grades mapped to one ordinal number."""
    p = train_parcels(spark, root)
    return p.select("ID", quality_code(F.col(QUALITY)).alias("quality"))


def clip_null_safe(c: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi]; NaN and infinities become NULL first; NULL stays NULL."""
    v = F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    return F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)


def clip_floors_quality(spark: SparkSession, root: str) -> DataFrame:
    """Floors clipped to [0, 25] and recoded quality to [0, 12], missing kept missing."""
    p = train_parcels(spark, root)
    return p.select(
        "ID",
        clip_null_safe(F.col("MAXBUILDINGFLOOR"), *FLOOR_RANGE).alias("MAXBUILDINGFLOOR"),
        clip_null_safe(quality_code(F.col(QUALITY)), *QUALITY_RANGE).alias("quality"),
    )


_NUMERIC = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)


def _unpivot_cells(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """(key, column_name, missing) for every cell of the columns."""
    cells = []
    for c in columns:
        v = F.col(c)
        missing = v.isNull()
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(v)
        cells.append(F.struct(F.lit(c).alias("column_name"), missing.alias("_missing")))
    return df.select(key, F.explode(F.array(*cells)).alias("_c")).select(key, "_c.*")


def zero_fill_columns(
    spark: SparkSession, root: str, constant: float = 0.0, exempt: list[str] | None = None
) -> DataFrame:
    """One row per missing numeric cell outside the exempt list, with the fill constant."""
    exempt = ["MAXBUILDINGFLOOR"] if exempt is None else exempt
    p = train_parcels(spark, root)
    cols = [f.name for f in p.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exempt]
    cells = _unpivot_cells(p, "ID", cols).where(F.col("_missing"))
    return cells.select("ID", "column_name", F.lit(float(constant)).alias("value"))


def missing_value_report(spark: SparkSession, root: str, threshold: int = MISSING_THRESHOLD) -> DataFrame:
    """Missing values per column of the labelled parcels, flagged over a threshold."""
    p = train_parcels(spark, root)
    aggs = []
    for f in p.schema.fields:
        v = F.col(f.name)
        miss = v.isNull() | F.isnan(v) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else v.isNull()
        aggs.append(F.sum(miss.cast("long")).alias(f.name))
    wide = p.agg(*aggs)
    names = [f.name for f in p.schema.fields]
    long = wide.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("n_null")) for n in names])).alias("_e")
    ).select("_e.*")
    return long.withColumn("n_null", F.coalesce("n_null", F.lit(0)).cast("long")).withColumn(
        "over_threshold", F.col("n_null") > threshold
    )


def category_levels(spark: SparkSession, root: str, columns: tuple[str, ...] = (QUALITY, LABEL)) -> DataFrame:
    """Distinct values (NULL included) of categorical columns with their parcel counts."""
    p = train_parcels(spark, root)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = p.select(F.explode(entries).alias("_e")).select("_e.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def class_shares_of(df: DataFrame, label: str = LABEL) -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n") / total)


def class_shares(spark: SparkSession, root: str) -> DataFrame:
    """Labelled parcels per use class and each class's share."""
    return class_shares_of(train_parcels(spark, root))


def audit_parcel_ids(spark: SparkSession, root: str) -> DataFrame:
    """Per ID over both raw files: row counts, conflicting repeats, presence in both."""

    def per_table(which: str) -> DataFrame:
        raw = read_parcels(spark, root, which)
        row = F.struct(*[F.col(c) for c in raw.columns])
        return raw.groupBy("ID").agg(
            F.count(F.lit(1)).alias(f"{which}_rows"),
            (F.count_distinct(row) > 1).alias(f"{which}_conflict"),
        )

    t, s = per_table("train"), per_table("score")
    j = t.join(s, "ID", "full")
    return j.select(
        "ID",
        F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
        F.coalesce("score_rows", F.lit(0)).cast("long").alias("score_rows"),
        (F.coalesce("train_conflict", F.lit(False)) | F.coalesce("score_conflict", F.lit(False))).alias("conflicting"),
        (F.col("train_rows").isNotNull() & F.col("score_rows").isNotNull()).alias("in_both"),
    )


def _names_with_levels(df: DataFrame, column: str) -> DataFrame:
    schema_names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "name string")
    levels = df.where(F.col(column).isNotNull()).select(F.concat(F.lit(column + "_"), F.col(column)).alias("name")).distinct()
    return schema_names.unionByName(levels).distinct()


def align_train_score_columns(spark: SparkSession, root: str, column: str = QUALITY) -> DataFrame:
    """Feature names on each side (columns plus one-hot levels), with the shared ones ordered."""
    t = _names_with_levels(read_parcels(spark, root, "train"), column).withColumn("in_train", F.lit(True))
    s = _names_with_levels(read_parcels(spark, root, "score"), column).withColumn("in_score", F.lit(True))
    j = t.join(s, "name", "full").select(
        "name", F.coalesce("in_train", F.lit(False)).alias("in_train"), F.coalesce("in_score", F.lit(False)).alias("in_score")
    )
    both = j.where(F.col("in_train") & F.col("in_score"))
    pos = both.select("name", (F.row_number().over(Window.orderBy("name")) - 1).cast("int").alias("kept_position"))
    return j.join(pos, "name", "left")


def sanitize_names(names: DataFrame) -> DataFrame:
    """(position, original) -> sanitized: non-ASCII names become '<position>_not_ascii',
    then every character outside [A-Za-z0-9_] becomes '_'.  Fails on a collision."""
    non_ascii = F.col("original").rlike(r"[^\x00-\x7F]")
    base = F.when(non_ascii, F.concat(F.col("position").cast("string"), F.lit("_not_ascii"))).otherwise(F.col("original"))
    out = names.withColumn("sanitized", F.regexp_replace(base, r"[^A-Za-z0-9_]", "_"))
    dup = out.groupBy("sanitized").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"sanitized column names collide: {dup[0]['sanitized']}")
    return out


def sanitize_column_names(spark: SparkSession, root: str) -> DataFrame:
    """Learner-safe names for the one-hot columns of the enriched categorical labels."""
    from cadastra.plans.enrich import noise_label, zone_labels

    train_key = F.col("source") == "train"
    noise = noise_label(spark, root).where(train_key).select("ID", "ruido")
    zones = zone_labels(spark, root).where(train_key).select("ID", "ZONA_METROPOLITANA", "CALIDAD_AIRE")
    enriched = noise.join(zones, "ID")
    columns = ["ruido", "ZONA_METROPOLITANA", "CALIDAD_AIRE"]
    entries = F.array(*[F.struct(F.lit(i).alias("_ci"), F.lit(c).alias("_col"), F.col(c).alias("_val")) for i, c in enumerate(columns)])
    vals = enriched.select(F.explode(entries).alias("_e")).select("_e.*").where(F.col("_val").isNotNull()).distinct()
    order = Window.orderBy("_ci", "_val")
    names = vals.select(
        (F.row_number().over(order) - 1).cast("int").alias("position"),
        F.concat(F.col("_col"), F.lit("_"), F.col("_val")).alias("original"),
    )
    return sanitize_names(names)


# ---------------------------------------------------------------------------
# Encodings
# ---------------------------------------------------------------------------


def label_index_table(train: DataFrame, label: str = LABEL) -> DataFrame:
    """(label, label_index): distinct labels numbered in code-point order."""
    labels = train.select(label).where(F.col(label).isNotNull()).distinct()
    return labels.select(label, (F.row_number().over(Window.orderBy(label)) - 1).cast("int").alias("label_index"))


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Use classes numbered in sorted order."""
    return label_index_table(train_parcels(spark, root))


def category_codes(spark: SparkSession, root: str, column: str = QUALITY) -> DataFrame:
    """Integer codes in code-point order of the training vocabulary; NULL if unseen."""
    p = all_parcels(spark, root)
    vocab = p.where((F.col("source") == "train") & F.col(column).isNotNull()).select(column).distinct()
    vocab = vocab.select(column, (F.row_number().over(Window.orderBy(column)) - 1).cast("int").alias("code"))
    return p.select("source", "ID", column).join(vocab, column, "left").select("source", "ID", "code")


def one_hot_categories(spark: SparkSession, root: str, column: str = QUALITY) -> DataFrame:
    """One 0/1 flag per training level of the column, no level dropped."""
    p = all_parcels(spark, root)
    levels = sorted(
        r[0] for r in p.where((F.col("source") == "train") & F.col(column).isNotNull()).select(column).distinct().collect()
    )
    flags = F.array(*[F.struct(F.lit(v).alias("level"), (F.col(column) == F.lit(v)).cast("int").alias("flag")) for v in levels])
    out = p.select("source", "ID", F.explode(flags).alias("_f")).select("source", "ID", "_f.*")
    return out.withColumn("flag", F.coalesce("flag", F.lit(0)))


def ordered_target_encoding_of(
    train: DataFrame, score: DataFrame, column: str, target: str, key: str = "ID"
) -> tuple[DataFrame, DataFrame]:
    """Ordered target encoding of ``column`` by ``target`` in ascending ``key`` order.

    Training row: (sum of earlier targets in its category + p) / (earlier count + 1),
    p the overall target mean.  Scoring row: (category total + p) / (count + 1)
    when the category has at least two training rows, else p.

    Running sums never use a window over a whole category: ``key`` ranges of
    about equal size are the buckets, bucket totals are prefix-summed over the
    small (category, bucket) table, and the row-level window runs inside one
    (category, bucket).
    """
    p = train.agg(F.avg(F.col(target).cast("double"))).first()[0]
    t = train.select(key, F.col(column).alias("_cat"), F.col(target).cast("double").alias("_y"))
    # written once, because ranges are drawn from a sample and must be the same in both uses below
    t = save_shared(t.repartitionByRange(key).withColumn("_b", F.spark_partition_id()), "key-ranges")
    tot = t.groupBy("_cat", "_b").agg(F.sum("_y").alias("_bs"), F.count(F.lit(1)).alias("_bc"))
    w = Window.partitionBy("_cat").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    off = tot.select(
        F.col("_cat").alias("_ocat"),
        F.col("_b").alias("_ob"),
        F.coalesce(F.sum("_bs").over(w), F.lit(0.0)).alias("_os"),
        F.coalesce(F.sum("_bc").over(w), F.lit(0)).alias("_oc"),
    )
    t = t.join(off, t["_cat"].eqNullSafe(off["_ocat"]) & (t["_b"] == off["_ob"]))
    inner = Window.partitionBy("_cat", "_b").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    run_s = F.coalesce(F.sum("_y").over(inner), F.lit(0.0))
    run_c = F.coalesce(F.count("_y").over(inner), F.lit(0))
    enc_train = t.select(key, ((F.col("_os") + run_s + F.lit(p)) / (F.col("_oc") + run_c + 1)).alias("encoded"))

    totals = tot.groupBy("_cat").agg(F.sum("_bs").alias("_ts"), F.sum("_bc").alias("_tc"))
    s = score.select(key, F.col(column).alias("_cat"))
    s = s.join(totals.withColumnRenamed("_cat", "_tcat"), s["_cat"].eqNullSafe(F.col("_tcat")), "left")
    enc = F.when(F.col("_tc") >= 2, (F.col("_ts") + F.lit(p)) / (F.col("_tc") + 1)).otherwise(F.lit(p))
    enc_score = s.select(key, enc.alias("encoded"))
    return enc_train, enc_score


def ordered_target_encoding(spark: SparkSession, root: str, column: str = QUALITY) -> DataFrame:
    """Ordered target encoding of the quality grade by the class code."""
    train = train_parcels(spark, root)
    labels = label_index_table(train)
    t = train.join(labels, LABEL)
    et, es = ordered_target_encoding_of(t, score_parcels(spark, root), column, "label_index")
    return et.withColumn("source", F.lit("train")).unionByName(es.withColumn("source", F.lit("score"))).select(
        "source", "ID", "encoded"
    )


def argmax_index(scores: Column) -> Column:
    """0-based position of the largest non-NULL score, lowest on ties; NULL if all NULL."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def predicted_class_argmax(spark: SparkSession, root: str) -> DataFrame:
    """Predicted class from a vector of class scores (stand-in scores from band quantiles)."""
    train = train_parcels(spark, root)
    cols = ["Q_R_4_0_5", "Q_G_3_0_5", "Q_B_2_0_5", "Q_NIR_8_0_5", "Q_R_4_0_9", "Q_G_3_0_9", "Q_B_2_0_9"]
    scored = train.select("ID", argmax_index(F.array(*[F.col(c) for c in cols])).alias("class_index"))
    labels = label_index_table(train).withColumnRenamed("label_index", "class_index")
    return scored.join(labels, "class_index", "left").select("ID", "class_index", LABEL)


def balanced_class_weights_of(df: DataFrame, label: str = LABEL) -> DataFrame:
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy()
    return counts.withColumn("weight", F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n")))


def balanced_class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Class weights inversely proportional to class frequency."""
    return balanced_class_weights_of(train_parcels(spark, root))


# ---------------------------------------------------------------------------
# Metrics
# ---------------------------------------------------------------------------


def confusion_counts(df: DataFrame, truth: str, predicted: str) -> DataFrame:
    """(true_class, predicted_class, n, share_of_true) for each occurring pair."""
    c = df.groupBy(F.col(truth).alias("true_class"), F.col(predicted).alias("predicted_class")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return c.withColumn("share_of_true", F.col("n") / F.sum("n").over(Window.partitionBy("true_class")))


def macro_metrics_of(df: DataFrame, truth: str, predicted: str, weight: str | None = None) -> DataFrame:
    """Accuracy and macro precision, recall, F1, F0.5, F2 over classes seen in truth or prediction."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    pairs = df.groupBy(F.col(truth).alias("_t"), F.col(predicted).alias("_p")).agg(F.sum(w).alias("_n"))
    tp = pairs.where(F.col("_t") == F.col("_p")).groupBy(F.col("_t").alias("c")).agg(F.sum("_n").alias("tp"))
    t_tot = pairs.groupBy(F.col("_t").alias("c")).agg(F.sum("_n").alias("t_n"))
    p_tot = pairs.groupBy(F.col("_p").alias("c")).agg(F.sum("_n").alias("p_n"))
    per = t_tot.join(p_tot, "c", "full").join(tp, "c", "left").where(F.col("c").isNotNull())
    per = per.select(
        "c",
        F.coalesce("tp", F.lit(0.0)).alias("tp"),
        (F.coalesce("p_n", F.lit(0.0)) - F.coalesce("tp", F.lit(0.0))).alias("fp"),
        (F.coalesce("t_n", F.lit(0.0)) - F.coalesce("tp", F.lit(0.0))).alias("fn"),
    )

    def ratio(a: Column, b: Column) -> Column:
        return F.when(b > 0, a / b).otherwise(F.lit(0.0))

    def fbeta(beta: float) -> Column:
        b2 = beta * beta
        return ratio((1 + b2) * F.col("tp"), (1 + b2) * F.col("tp") + b2 * F.col("fn") + F.col("fp"))

    per = per.select(
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision_macro"),
        ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall_macro"),
        fbeta(1.0).alias("f1_macro"),
        fbeta(0.5).alias("f05_macro"),
        fbeta(2.0).alias("f2_macro"),
        "tp",
        (F.col("tp") + F.col("fn")).alias("support"),
    )
    agg = per.agg(
        (F.sum("tp") / F.sum("support")).alias("accuracy"),
        *[F.avg(m).alias(m) for m in ("precision_macro", "recall_macro", "f1_macro", "f05_macro", "f2_macro")],
    )
    names = ["accuracy", "precision_macro", "recall_macro", "f1_macro", "f05_macro", "f2_macro"]
    return agg.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])).alias("_m")
    ).select("_m.*")


def _stand_in_predictions(spark: SparkSession, root: str) -> DataFrame:
    train = train_parcels(spark, root)
    labels = label_index_table(train)
    pred = labels.select(F.col("label_index").alias("_pi"), F.col(LABEL).alias("_pred"))
    t = train.select("ID", LABEL, (F.col("CONTRUCTIONYEAR") % 7).alias("_pi"))
    return t.join(pred, "_pi", "left")


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """True against predicted use classes (stand-in prediction from the construction year)."""
    return confusion_counts(_stand_in_predictions(spark, root), LABEL, "_pred")


def macro_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro metrics of the stand-in prediction."""
    return macro_metrics_of(_stand_in_predictions(spark, root), LABEL, "_pred")


# ---------------------------------------------------------------------------
# Sampling and splitting
# ---------------------------------------------------------------------------

HOLDOUT_FRACTION = 0.15
HOLDOUT_SEED = 15
FOLDS = 3
FOLD_SEED = 42
UNDERSAMPLE_FRACTION = 0.11


def sample_rows(spark: SparkSession, root: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """A uniform sample of exactly min(n, N) labelled parcels."""
    return SA.sample_rows(train_parcels(spark, root).select("ID", LABEL), "ID", n, seed)


def holdout_split(train: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = HOLDOUT_SEED) -> DataFrame:
    return SA.stratified_split(train, "ID", LABEL, fraction, seed)


def stratified_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Stratified 15% hold-out with exact sizes (largest remainders)."""
    return holdout_split(train_parcels(spark, root).select("ID", LABEL)).select("ID", LABEL, "split")


def stratified_folds(spark: SparkSession, root: str, k: int = FOLDS, seed: int = FOLD_SEED) -> DataFrame:
    """Three shuffled folds with class proportions preserved."""
    folds = SA.stratified_folds(train_parcels(spark, root).select("ID", LABEL), "ID", LABEL, k, seed)
    return folds.select("ID", LABEL, "fold")


def undersample_majority(
    spark: SparkSession, root: str, fraction: float = UNDERSAMPLE_FRACTION, seed: int = 11
) -> DataFrame:
    """The majority class cut to int(fraction * n) rows, other classes whole."""
    return SA.undersample(train_parcels(spark, root).select("ID", LABEL), "ID", LABEL, MAJORITY, fraction, seed)


def undersampled_validation_folds_of(
    folds: DataFrame, k: int = FOLDS, fraction: float = UNDERSAMPLE_FRACTION, seed: int = 5
) -> DataFrame:
    """(fold, role, ID, CLASE, copies): whole training parts; validation parts with the
    majority replaced by int(fraction * m) draws with replacement."""
    parts = []
    for f in range(k):
        train_part = folds.where(F.col("fold") != f).select(F.lit(f).alias("fold"), F.lit("train").alias("role"), "ID", LABEL, F.lit(1).alias("copies"))
        val = folds.where(F.col("fold") == f)
        minority = val.where(F.col(LABEL) != MAJORITY).select(F.lit(f).alias("fold"), F.lit("validation").alias("role"), "ID", LABEL, F.lit(1).alias("copies"))
        major = val.where(F.col(LABEL) == MAJORITY)
        m = major.count()
        drawn = SA.draws_with_replacement(major.select("ID", LABEL), "ID", int(m * fraction), seed, salt=f"fold{f}")
        drawn = drawn.select(F.lit(f).alias("fold"), F.lit("validation").alias("role"), "ID", LABEL, "copies")
        parts += [train_part, minority, drawn]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("fold", F.col("fold").cast("int")).withColumn("copies", F.col("copies").cast("int"))


def undersampled_validation_folds(spark: SparkSession, root: str) -> DataFrame:
    """Folds whose validation parts keep a resampled 11% of the majority class."""
    folds = stratified_folds(spark, root)
    return undersampled_validation_folds_of(folds)


def band_profile_by_class_approx(spark: SparkSession, root: str, accuracy: int = 1000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each band mean per use class."""
    from cadastra.plans.features import band_means

    train = train_parcels(spark, root)
    m = band_means(train)
    entries = F.array(*[F.struct(F.lit(BAND_NAMES[b]).alias("band"), m[f"media_{BAND_NAMES[b]}"].alias("_v")) for b in BANDS])
    long = train.select(LABEL, F.explode(entries).alias("_e")).select(LABEL, "_e.*").where(F.col("_v").isNotNull())
    q = F.percentile_approx("_v", [0.1, 0.5, 0.9], accuracy)
    out = long.groupBy(LABEL, "band").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(LABEL, "band", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
