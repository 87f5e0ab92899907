"""Daily load-profile jobs: read a source, regularise, compute 21 features per meter-day.

Each ``*_job(spark, data_dir)`` reads the source tables under ``data_dir``,
writes its feature table under the job output folder (replacing that source's
earlier output) and returns the written table.  The lighter functions return
intermediate tables (profiles, symbolic levels, ...) without writing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DailyParams
from ..operators import daily as D
from ..operators import regularize as R
from ..sources.readings import SOURCES, canonical_source, read_meter_readings
from .output import table_location, write_table

READINGS = DailyParams(step_minutes=30)


def order_column(dataset: str) -> str:
    """Which column says which delivery came first."""
    return "reading_id" if dataset == "readings" else "seq"


def source_params(dataset: str) -> DailyParams:
    return DailyParams(step_minutes=SOURCES[dataset][1])


def source_profiles(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    params = source_params(dataset)
    readings = canonical_source(spark, data_dir, dataset)
    return R.daily_profiles(readings, params.step_minutes, order_column(dataset))


def source_daily_features(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Features of every complete day of one source (not written)."""
    return D.daily_features(source_profiles(spark, data_dir, dataset), source_params(dataset))


def write_daily_features(spark: SparkSession, features: DataFrame, dataset: str) -> DataFrame:
    return write_table(features, table_location(spark, f"daily_features/{dataset}"))


def run_daily_job(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Compute and write one source's daily feature table; return the written table."""
    return write_daily_features(spark, source_daily_features(spark, data_dir, dataset), dataset)


def daily_load_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_daily_job(spark, data_dir, "readings")


def daily_features_coded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_daily_job(spark, data_dir, "coded")


def daily_features_households_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from .quality_jobs import write_unparseable_household_values

    write_unparseable_household_values(spark, data_dir)
    return run_daily_job(spark, data_dir, "households")


def daily_features_buildings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_daily_job(spark, data_dir, "buildings")


def daily_features_plants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_daily_job(spark, data_dir, "plants")


def daily_features_interval_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_daily_job(spark, data_dir, "export")


def daily_features_all_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job of every source, write each table, then write the merged table."""
    jobs = {
        "readings": daily_load_features_job,
        "coded": daily_features_coded_job,
        "households": daily_features_households_job,
        "buildings": daily_features_buildings_job,
        "plants": daily_features_plants_job,
        "export": daily_features_interval_export_job,
    }
    # The six jobs are independent; submitting them from separate driver threads
    # lets Spark run their stages side by side instead of one job at a time.
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {dataset: pool.submit(job, spark, data_dir) for dataset, job in jobs.items()}
        tables = {dataset: f.result() for dataset, f in futures.items()}
    parts = []
    for dataset, table in tables.items():
        parts.append(table.select(
            F.lit(dataset).alias("dataset"),
            F.col("unique_id").cast("string").alias("unique_id"),
            "date",
            *D.DAILY_FEATURES,
        ))
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p)
    return write_table(merged, table_location(spark, "daily_features_all"))


def clean_daily_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily features of the cleaned readings (rejected meters, imputation and flat days applied first)."""
    from .quality_jobs import clean_readings_job

    cleaned = clean_readings_job(spark, data_dir).drop("imputed")
    features = D.daily_features(R.daily_profiles(cleaned, READINGS.step_minutes), READINGS)
    return write_table(features, table_location(spark, "daily_features_clean/readings"))


# Intermediate tables of the readings job.

def readings_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_profiles(read_meter_readings(spark, data_dir), READINGS.step_minutes)


def dedupe_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dedupe_readings(read_meter_readings(spark, data_dir)).select(
        "reading_id", "unique_id", "timestamp", "y", "arrived_at"
    )


def align_to_grid_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.align_to_grid(read_meter_readings(spark, data_dir), READINGS.step_minutes)


def interpolate_gaps_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.interpolate_gaps(read_meter_readings(spark, data_dir), READINGS.step_minutes)


def gap_runs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.gap_runs(read_meter_readings(spark, data_dir), READINGS.step_minutes)


def complete_day_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.complete_day_counts(read_meter_readings(spark, data_dir), READINGS.step_minutes)


def daily_profiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings_profiles(spark, data_dir)


def znormalize_days_table(spark: SparkSession, data_dir: str) -> DataFrame:
    z = D.znormalize_days(readings_profiles(spark, data_dir), READINGS)
    return z.select("unique_id", "date", "day_mean", "day_sd", "z")


def sax_levels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = D.profile_transform(readings_profiles(spark, data_dir), READINGS)
    return t.select("unique_id", "date", "levels")


def sax_words_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = D.profile_transform(readings_profiles(spark, data_dir), READINGS)
    return t.select("unique_id", "date", "word")


def sax_level_diffs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = D.profile_transform(readings_profiles(spark, data_dir), READINGS)
    return t.select("unique_id", "date", "dlevels")


def raw_diffs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = D.profile_transform(readings_profiles(spark, data_dir), READINGS)
    return t.select("unique_id", "date", "dv")


def run_lengths_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.run_length_table(readings_profiles(spark, data_dir), READINGS)


def daily_global_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.global_features(readings_profiles(spark, data_dir), READINGS)


def daily_peak_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.peak_features(readings_profiles(spark, data_dir), READINGS)


def peak_segments_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.peak_segments(readings_profiles(spark, data_dir), READINGS)
