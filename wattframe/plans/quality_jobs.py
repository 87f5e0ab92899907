"""Quality profiling and cleaning jobs over ``meter_readings`` and the other sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality as Q
from ..sources.readings import (
    canonical_readings_all_sources,
    read_meter_readings,
    read_source,
    unparseable_household_values,
)
from .output import table_location, write_table

METRIC_COLUMNS = ["unique_id", "rows", "missing_pct", "zero_pct", "duration_days"]


def meter_quality_metrics_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.meter_quality_metrics(read_meter_readings(spark, data_dir)).select(*METRIC_COLUMNS)


def worst_meters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.worst_meters(Q.meter_quality_metrics(read_meter_readings(spark, data_dir)))


def rejected_meters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.rejected_meters(Q.meter_quality_metrics(read_meter_readings(spark, data_dir)))


def quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-meter quality table and the three top-25 lists; return the per-meter table."""
    metrics = write_table(Q.meter_quality_metrics(read_meter_readings(spark, data_dir)),
                          table_location(spark, "quality/metrics"))
    worst = write_table(Q.worst_meters(metrics), table_location(spark, "quality/worst_meters"))
    return write_table(Q.quality_report(metrics, worst), table_location(spark, "quality/report"))


def drop_bad_meters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_meter_readings(spark, data_dir)
    return Q.drop_bad_meters(readings, Q.rejected_meters(Q.meter_quality_metrics(readings)))


def impute_weekday_median_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.impute_weekday_median(read_meter_readings(spark, data_dir))


def impute_weekday_median_approx_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.impute_weekday_median(read_meter_readings(spark, data_dir), approx_accuracy=10000)


def flat_days_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.flat_days(read_meter_readings(spark, data_dir))


def drop_flat_days_table(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_meter_readings(spark, data_dir)
    return Q.drop_flat_days(readings, Q.flat_days(readings))


def write_cleaned(readings: DataFrame, folder: str, rules: Q.QualityRules = Q.QualityRules()) -> DataFrame:
    """Metrics on raw rows, then rejection, imputation and flat-day removal, each written under ``folder``.

    Flat days are searched in the stored imputed rows, so that the medians are computed once.
    """
    spark = readings.sparkSession
    metrics = write_table(Q.meter_quality_metrics(readings), table_location(spark, f"{folder}/metrics"))
    rejected = write_table(Q.rejected_meters(metrics, rules), table_location(spark, f"{folder}/rejected_meters"))
    imputed = write_table(Q.impute_weekday_median(Q.drop_bad_meters(readings, rejected)),
                          table_location(spark, f"{folder}/imputed"))
    flat = write_table(Q.flat_days(imputed), table_location(spark, f"{folder}/flat_days"))
    return write_table(Q.drop_flat_days(imputed, flat, stored=True), table_location(spark, f"{folder}/readings"))


def clean_readings_job(spark: SparkSession, data_dir: str, rules: Q.QualityRules = Q.QualityRules()) -> DataFrame:
    """The cleaning job: returns the cleaned rows, read back from the written table."""
    return write_cleaned(read_meter_readings(spark, data_dir), "clean", rules)


def load_percentiles_approx_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.load_percentiles_approx(read_meter_readings(spark, data_dir))


def canonical_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_readings_all_sources(spark, data_dir)


def quality_by_source_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_by_source(canonical_readings_all_sources(spark, data_dir))


def meters_per_day_approx_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.meters_per_day_approx(canonical_readings_all_sources(spark, data_dir))


def unparseable_household_values_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return unparseable_household_values(read_source(spark, data_dir, "household_halfhours"))


def write_unparseable_household_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine household rows whose value text does not parse."""
    return write_table(unparseable_household_values_table(spark, data_dir),
                       table_location(spark, "quarantine/household_halfhours"))
