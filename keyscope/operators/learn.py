"""Learned classifiers over the profile, trained with Spark MLlib.

``lookup_classifier`` learns from curated registration decisions (YES / NO)
which primary keys are lookup tables and scores the keys nobody has decided
yet. ``pk_column_classifier`` learns from declared primary keys which columns
behave as keys and proposes one for each table that declares none.

Both build their features with DataFrame expressions and train a logistic
regression; training and scoring are distributed Spark jobs, so they grow with
the profile. When the labels hold only one class the model cannot separate
anything, and the rule-based score stands in for the probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyscope.functions.names import strip_space
from keyscope.operators.audit import REG_KEYS
from keyscope.schemas import K4, T3

LOOKUP_FEATURES = ["f_fan_in", "f_ratio", "f_name", "f_log_rows", "f_small", "f_medium", "f_self_ratio"]


def _lookup_features(lookup: DataFrame) -> DataFrame:
    pks = lookup.filter(F.col("is_pk") == 1)
    return pks.select(
        *K4,
        "pk_lookup_score",
        F.log10(F.lit(1.0) + F.coalesce("pk_num_fk_columns", F.lit(1)).cast("double")).alias("f_fan_in"),
        F.coalesce("pk_avg_fk_ratio", F.lit(0.0)).alias("f_ratio"),
        F.coalesce("pk_name_score", F.lit(0.0)).alias("f_name"),
        F.log10(F.lit(1.0) + F.coalesce("total_rows", F.lit(0)).cast("double")).alias("f_log_rows"),
        (F.col("pk_size_class") == "SMALL").cast("double").alias("f_small_raw"),
        (F.col("pk_size_class") == "MEDIUM").cast("double").alias("f_medium_raw"),
        F.coalesce(
            F.try_divide(F.col("distinct_values").cast("double"), F.col("total_rows").cast("double")), F.lit(0.0)
        ).alias("f_self_ratio"),
    ).withColumns(
        {"f_small": F.coalesce("f_small_raw", F.lit(0.0)), "f_medium": F.coalesce("f_medium_raw", F.lit(0.0))}
    )


def registration_labels(registrations: DataFrame) -> DataFrame:
    """One label per registered key (names lower-cased): the latest decided
    registration, 1.0 for YES and 0.0 for NO (case and padding ignored)."""
    decided = registrations.withColumn("d", F.upper(strip_space("decision"))).filter(F.col("d").isin("YES", "NO"))
    latest = decided.groupBy(*[F.lower(c).alias("m_" + k) for c, k in zip(REG_KEYS, K4)]).agg(
        F.max_by("d", "registered_at").alias("d")
    )
    return latest.select(*["m_" + k for k in K4], F.when(F.col("d") == "YES", 1.0).otherwise(0.0).alias("label"))


def _fit_and_score(train: DataFrame, score: DataFrame, features: list[str], fallback: str) -> DataFrame:
    classes = [r[0] for r in train.select("label").distinct().collect()]
    if len(classes) < 2:
        return score.withColumn("probability_", F.col(fallback).cast("double"))
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    model = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    return model.transform(score).withColumn("probability_", vector_to_array("probability")[1])


def lookup_classifier(lookup: DataFrame, registrations: DataFrame) -> DataFrame:
    """Lookup probability of every PK that has no decided registration."""
    feats = _lookup_features(lookup).withColumns({"m_" + k: F.lower(k) for k in K4})
    labels = registration_labels(registrations)
    keys = ["m_" + k for k in K4]
    train = feats.join(labels, keys, "inner")
    todo = feats.join(labels, keys, "left_anti")
    scored = _fit_and_score(train, todo, LOOKUP_FEATURES, "pk_lookup_score")
    return scored.select(
        *K4,
        F.col("pk_lookup_score").alias("rule_score"),
        F.col("probability_").alias("lookup_probability"),
        (F.col("probability_") >= 0.5).alias("predicted_lookup"),
    )


PK_FEATURES = ["f_first", "f_named_after_table", "f_plain_id", "f_not_null", "f_integer", "f_unique", "f_ratio"]


def _column_features(columns: DataFrame, profile: DataFrame) -> DataFrame:
    """Features of every key-like column: position, naming, type, uniqueness."""
    prof = profile.select(*K4, "total_rows", "distinct_values")
    lname = F.lower("column_name")
    ltable = F.lower("table_name")
    ratio = F.try_divide(F.col("distinct_values").cast("double"), F.col("total_rows").cast("double"))
    return columns.join(prof, K4, "left").select(
        *K4,
        "column_id",
        (F.col("column_id") == 1).cast("double").alias("f_first"),
        ((lname == F.concat(ltable, F.lit("id"))) | (lname == F.concat(ltable, F.lit("_id")))).cast("double").alias(
            "f_named_after_table"
        ),
        (lname == "id").cast("double").alias("f_plain_id"),
        (~F.coalesce(F.col("is_nullable"), F.lit(True))).cast("double").alias("f_not_null"),
        F.lower("type_name").isin("int", "bigint", "smallint", "tinyint").cast("double").alias("f_integer"),
        F.coalesce(ratio >= 0.999, F.lit(False)).cast("double").alias("f_unique"),
        F.coalesce(F.least(F.lit(1.0), ratio), F.lit(0.0)).alias("f_ratio"),
    )


def pk_column_classifier(
    key_columns: DataFrame, pk_flags: DataFrame, tables_without_pk: DataFrame, profile: DataFrame
) -> DataFrame:
    """For each table without a PK, its key columns ranked by key probability;
    the top one per table is proposed when its probability reaches 0.5."""
    feats = _column_features(key_columns, profile)
    labelled = feats.join(pk_flags.select(*K4, F.col("is_pk").cast("double").alias("label")), K4, "inner")
    without = tables_without_pk.select(*T3)
    train = labelled.join(without, T3, "left_anti")
    todo = feats.join(without, T3, "left_semi").withColumn(
        "rule", (F.col("f_first") + F.col("f_named_after_table") + F.col("f_unique")) / F.lit(3.0)
    )
    scored = _fit_and_score(train, todo, PK_FEATURES, "rule")
    w = Window.partitionBy(*T3).orderBy(F.col("probability_").desc(), F.col("column_id").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w))
    return ranked.select(
        *K4,
        F.col("probability_").alias("pk_probability"),
        F.col("rank").cast("bigint"),
        ((F.col("rank") == 1) & (F.col("probability_") >= 0.5)).alias("proposed"),
    )
