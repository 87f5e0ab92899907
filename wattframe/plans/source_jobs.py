"""Adapter queries: each source as canonical readings (unique_id, timestamp, y)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import readings as S


def _adapted(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    df = S.ADAPTERS[table](S.read_source(spark, data_dir, table))
    return df.select("unique_id", "timestamp", "y")


def adapt_coded_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _adapted(spark, data_dir, "coded_readings")


def adapt_household_halfhours_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _adapted(spark, data_dir, "household_halfhours")


def adapt_building_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _adapted(spark, data_dir, "building_hourly")


def adapt_plant_hourly_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _adapted(spark, data_dir, "plant_hourly")


def adapt_interval_export_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _adapted(spark, data_dir, "interval_export")
