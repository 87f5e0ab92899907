"""Incremental daily-feature jobs: resume after a stop, and merge late readings.

Both keep their state in a table folder supplied by the caller (normally under
:func:`wattframe.plans.output.output_root`) and publish what they wrote in one
step (:mod:`wattframe.plans.manifest`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DailyParams
from ..operators import daily as D
from ..operators import regularize as R
from .manifest import current_entry, publish
from .output import list_dirs, new_run_id, write_table

LOG_COLUMNS = ["unique_id", "dataset", "finished_at"]
FEATURE_BUCKETS = 64


def _published(spark: SparkSession, state_dir: str, table: str, runs: list[str]) -> DataFrame:
    return spark.read.parquet(*(f"{state_dir}/{table}/run={run}" for run in runs))


def done_meters(spark: SparkSession, given_log: DataFrame, state_dir: str, dataset: str) -> DataFrame:
    """Meters of ``dataset`` already finished: in the given log or in this job's own log."""
    logs = given_log.select(*LOG_COLUMNS)
    runs = current_entry(spark, state_dir)[1].get("runs", [])
    if runs:
        logs = logs.unionByName(_published(spark, state_dir, "completed_meters", runs).select(*LOG_COLUMNS))
    return logs.where(F.col("dataset") == dataset).select("unique_id").distinct()


def resume_daily_features(spark: SparkSession, readings: DataFrame, given_log: DataFrame, state_dir: str,
                          dataset: str = "readings", params: DailyParams = DailyParams(),
                          order_col: str = "reading_id") -> DataFrame:
    """Daily features for meters not yet done; appended to the feature table and logged.

    Meters listed as done (exact id match) are removed by an anti join right
    after the scan, before any shuffle of their readings.  The new rows and the
    log of their meters are written as a run of ``<state_dir>/daily_features`` and
    of ``<state_dir>/completed_meters``, and count from the moment when the run is
    published: after a stop anywhere, the next call does all of its meters again.
    Returns the rows added by this run.
    """
    number, entry = current_entry(spark, state_dir)
    done = done_meters(spark, given_log, state_dir, dataset)
    todo = readings.join(done, "unique_id", "left_anti")
    features = D.daily_features(R.daily_profiles(todo, params.step_minutes, order_col), params)
    run = new_run_id()
    features.write.parquet(f"{state_dir}/daily_features/run={run}")
    new_rows = _published(spark, state_dir, "daily_features", [run])
    finished = new_rows.select("unique_id").distinct().select(
        F.col("unique_id").cast("string").alias("unique_id"), F.lit(dataset).alias("dataset"),
        F.localtimestamp().alias("finished_at"))
    finished.write.parquet(f"{state_dir}/completed_meters/run={run}")
    publish(spark, state_dir, number, {"runs": [*entry.get("runs", []), run]})
    return new_rows


def read_resumed_features(spark: SparkSession, state_dir: str) -> DataFrame:
    """All rows appended so far by :func:`resume_daily_features` (every published run)."""
    return _published(spark, state_dir, "daily_features", current_entry(spark, state_dir)[1]["runs"])


def _bucket(col: str = "unique_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(FEATURE_BUCKETS)).cast("int")


def _publish_buckets(rows: DataFrame, path: str, after: int, buckets: dict[str, str]) -> DataFrame:
    """Write ``rows`` with their ``bucket`` as a new run, which from then on holds these buckets."""
    spark, run = rows.sparkSession, new_run_id()
    rows.write.partitionBy("bucket").parquet(f"{path}/run={run}")
    written = [b.removeprefix("bucket=") for b in list_dirs(spark, f"{path}/run={run}") if b.startswith("bucket=")]
    publish(spark, path, after, {"buckets": buckets | dict.fromkeys(written, run)})
    return read_feature_table(spark, path)


def write_feature_table(features: DataFrame, path: str) -> DataFrame:
    """Write a new daily feature table, split into hash buckets of the meter id.

    Layout: ``<path>/run=<run>/bucket=<b>``.  A merge writes the buckets that it
    changes as a new run; the published entry names the run of every bucket, so
    nothing is ever overwritten.
    """
    return _publish_buckets(features.withColumn("bucket", _bucket()), path, 0, {})


def _read_buckets(spark: SparkSession, path: str, buckets: dict[str, str]) -> DataFrame:
    return spark.read.option("basePath", path).parquet(*(f"{path}/run={run}/bucket={b}" for b, run in buckets.items()))


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Current rows of a table written by :func:`write_feature_table`."""
    return _read_buckets(spark, path, current_entry(spark, path)[1]["buckets"]).drop("bucket", "run")


def merge_daily_features(spark: SparkSession, table_path: str, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into the feature table by (unique_id, date): updates replace or add keys.

    Only the buckets holding an updated meter are written again, as their current
    rows without the updated keys plus the updates.  If another merge is published
    meanwhile, this one fails and changes nothing.
    """
    number, entry = current_entry(spark, table_path)
    merged = write_table(updates.withColumn("bucket", _bucket()), f"{table_path}/_updates")
    touched = {str(r["bucket"]) for r in merged.select("bucket").distinct().collect()}
    if not touched:
        return read_feature_table(spark, table_path)
    held = {b: run for b, run in entry["buckets"].items() if b in touched}
    if held:
        current = _read_buckets(spark, table_path, held).select(*merged.columns)
        merged = merged.unionByName(current.join(merged.select("unique_id", "date"), ["unique_id", "date"], "left_anti"))
    return _publish_buckets(merged, table_path, number, entry["buckets"])


def upsert_daily_features(spark: SparkSession, table_path: str, arrivals: DataFrame, readings: DataFrame,
                          params: DailyParams = DailyParams()) -> DataFrame:
    """Recompute features only for meters with ``arrivals`` and merge them into the table.

    ``readings`` are all readings, the new arrivals included.  A day's features
    depend on its meter's neighbouring days (interpolation crosses midnight), so
    whole meters are recomputed; meters without arrivals keep their stored rows,
    which equal a full recomputation.
    """
    rows = readings.join(arrivals.select("unique_id").distinct(), "unique_id", "left_semi")
    updates = D.daily_features(R.daily_profiles(rows, params.step_minutes), params)
    return merge_daily_features(spark, table_path, updates)
