"""Which quarter-hour connections have solar panels, an electric vehicle or a heat pump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.predict import area_under_roc, connection_profiles, label_counts, train_and_score
from ..operators.series import ALL_COLUMNS
from ..sources.readings import read_source
from .daily_jobs import source_daily_features
from .output import table_location, write_table
from .series_jobs import source_series_features

INDICATORS = ("pv_installatie_indicator", "elektrisch_voertuig_indicator", "warmtepomp_indicator")


def connection_labels(spark: SparkSession, data_dir: str, indicator: str) -> DataFrame:
    """One label per connection (the indicator is fixed per connection)."""
    export = read_source(spark, data_dir, "interval_export")
    return export.groupBy(F.col("ean_id").alias("unique_id")).agg(F.max(indicator).alias("label"))


def _predict(spark: SparkSession, data_dir: str, indicator: str, winter: bool = False) -> DataFrame:
    features = source_daily_features(spark, data_dir, "export")
    # The model makes several passes over its input; a written per-connection
    # table keeps each pass from recomputing the daily features.
    name = "winter" if winter else "all"
    profiles = write_table(connection_profiles(features, winter=winter),
                           table_location(spark, f"predict/connection_profiles_{name}"))
    labels = write_table(connection_labels(spark, data_dir, indicator),
                         table_location(spark, f"predict/labels_{indicator}"))
    return train_and_score(profiles, labels)


def predict_pv_installation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "pv_installatie_indicator")


def predict_ev_charger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "elektrisch_voertuig_indicator")


def predict_heat_pump_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predict(spark, data_dir, "warmtepomp_indicator", winter=True)


def compare_feature_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well daily features, whole-series features and both recognise each kind of equipment.

    Every set is trained and tested on the same connections, those that have
    daily and series features.  The test scores are written per target and set.
    """
    daily = connection_profiles(source_daily_features(spark, data_dir, "export"))
    series = source_series_features(spark, data_dir, "export").select(
        "unique_id", *[F.col(c).cast("double").alias(c) for c in ALL_COLUMNS if c != "unique_id"])
    both = write_table(daily.join(series, "unique_id"), table_location(spark, "feature_sets/inputs"))
    sets = {"daily": both.select(*daily.columns), "series": both.select(*series.columns), "both": both}
    results = []
    for target in INDICATORS:
        labels = write_table(connection_labels(spark, data_dir, target).join(both.select("unique_id"), "unique_id"),
                             table_location(spark, f"feature_sets/labels_{target}"))
        n = label_counts(labels)
        both_labels = all(0 < n[f"{part}_positives"] < n[f"{part}_connections"] for part in ("train", "test"))
        for name, inputs in sets.items():
            scores = write_table(train_and_score(inputs, labels), table_location(spark, f"feature_sets/scores/{target}/{name}"))
            auc = area_under_roc(scores) if both_labels else None
            results.append((target, name, n["train_connections"], n["test_connections"], n["test_positives"], auc))
    return spark.createDataFrame(results, "target string, feature_set string, train_connections long, "
                                          "test_connections long, test_positives long, auc double")
