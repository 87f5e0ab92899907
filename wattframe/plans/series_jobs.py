"""Whole-series feature jobs over the cleaned readings of ``meter_readings``.

Every query here starts from the cleaning job's written output, so the
series see bad meters dropped, gaps imputed and flat days removed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import series as X
from ..operators.regularize import nan_to_null
from ..sources.readings import SOURCES, canonical_source
from .daily_jobs import order_column, source_params
from .output import table_location, write_table
from .quality_jobs import clean_readings_job, write_cleaned


def cleaned_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings_job(spark, data_dir).select("reading_id", "unique_id", "timestamp", "y")


def standardize_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.standardize_series(cleaned_readings(spark, data_dir))


def series_length_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.series_length(cleaned_readings(spark, data_dir))


def _group_table(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    _, z = _stored_series(spark, data_dir)
    if group in X.BLOCK_GROUPS:
        features = X.block_features(z)
    elif group in X.SMOOTHING_GROUPS:
        features = X.smoothing_features(z, [group])
    elif group == "hurst":
        features = X.hurst(z)
    elif group == "stl":
        features = X.decomposition(z)
    elif group == "entropy":
        features = X.spectral_entropy(z)
    else:
        features = X.heterogeneity(z)
    # Meters whose series is undefined (a NULL reading, one value, no spread) get NULL features.
    meters = z.select("unique_id").distinct()
    return meters.join(features.select("unique_id", *X.FEATURE_GROUPS[group]), "unique_id", "left")


def acf_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "acf")


def pacf_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "pacf")


def crossing_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "crossing")


def flat_spots_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "flat")


def spectral_entropy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "entropy")


def hurst_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "hurst")


def unitroot_kpss_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "kpss")


def unitroot_pp_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "pp")


def arch_lm_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "arch")


def nonlinearity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "nonlinearity")


def holt_parameters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "holt")


def holt_winters_parameters_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "hw")


def stl_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "stl")


def heterogeneity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return _group_table(spark, data_dir, "heterogeneity")


def lumpiness_table(spark: SparkSession, data_dir: str) -> DataFrame:
    _, z = _stored_series(spark, data_dir)
    return X.tile_features(z).select("unique_id", "lumpiness")


def stability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    _, z = _stored_series(spark, data_dir)
    return X.tile_features(z).select("unique_id", "stability")


def _stored_series(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned readings and their standardised series, written once so every feature family reads it."""
    cleaned = cleaned_readings(spark, data_dir)
    z = write_table(X.standardize_series(cleaned), table_location(spark, "series/standardized"))
    return cleaned, z


def series_features_basic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature group with a fixed definition, one row per cleaned meter; written."""
    cleaned, z = _stored_series(spark, data_dir)
    features = X.series_features(cleaned, X.BASIC_GROUPS, z=z).select(*X.BASIC_COLUMNS)
    return write_table(features, table_location(spark, "series_features_basic/readings"))


def series_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full whole-series feature set (basic groups plus decomposition and heterogeneity); written."""
    cleaned, z = _stored_series(spark, data_dir)
    features = X.series_features(cleaned, X.ALL_GROUPS, z=z).select(*X.ALL_COLUMNS)
    return write_table(features, table_location(spark, "series_features/readings"))


def source_series_features(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Clean one source and write the full feature set of its meters; one day is its seasonal period."""
    readings = canonical_source(spark, data_dir, dataset).select(
        F.col("unique_id").cast("string").alias("unique_id"), "timestamp", nan_to_null(F.col("y")).alias("y"),
        F.col(order_column(dataset)).alias("reading_id"))
    cleaned = write_cleaned(readings, f"clean_{dataset}")
    z = write_table(X.standardize_series(cleaned), table_location(spark, f"series/standardized_{dataset}"))
    features = X.series_features(cleaned, X.ALL_GROUPS, source_params(dataset).slots, z)
    return write_table(features, table_location(spark, f"series_features/{dataset}"))


#: Sources whose series jobs run at the same time; each keeps its plans in the driver's memory.
SIDE_BY_SIDE = 2


def series_features_all_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the series jobs of the sources, some side by side, then write the merged table with its dataset column."""
    with ThreadPoolExecutor(max_workers=SIDE_BY_SIDE) as pool:
        tables = list(pool.map(lambda dataset: source_series_features(spark, data_dir, dataset), SOURCES))
    named = [t.select(F.lit(dataset).alias("dataset"), *X.ALL_COLUMNS) for dataset, t in zip(SOURCES, tables, strict=True)]
    return write_table(reduce(DataFrame.unionByName, named), table_location(spark, "series_features_all"))
