"""Reports over the daily feature tables of ``meter_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import daily as D
from ..operators import reports as P
from .daily_jobs import READINGS, daily_load_features_job, readings_profiles


def monthly_feature_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.monthly_feature_summary(daily_load_features_job(spark, data_dir))


def fleet_peak_hour_histogram_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.fleet_peak_hour_histogram(D.peak_segments(readings_profiles(spark, data_dir), READINGS))


def sax_word_top_k_table(spark: SparkSession, data_dir: str) -> DataFrame:
    words = D.profile_transform(readings_profiles(spark, data_dir), READINGS).select("unique_id", "date", "word")
    return P.sax_word_top_k(words, 20)


def weekday_weekend_profiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.weekday_weekend_profiles(readings_profiles(spark, data_dir), READINGS.slots)
