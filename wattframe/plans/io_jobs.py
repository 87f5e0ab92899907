"""Incremental and exchange jobs over ``meter_readings``: resume, export."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..sources.readings import read_meter_readings, read_source
from .daily_jobs import READINGS, source_daily_features
from .delimited import export_features_csv
from .incremental import resume_daily_features
from .output import new_run_id, table_location


def resume_daily_features_job(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Daily features for meters of meter_readings not yet in the resume log.

    ``state_dir`` holds the appended feature table and this job's own log; a
    fresh folder is used when none is given, so the given log alone decides
    what is done.
    """
    state = state_dir or table_location(spark, f"resume/{uuid.uuid4().hex}")
    log = read_source(spark, data_dir, "completed_meters")
    return resume_daily_features(spark, read_meter_readings(spark, data_dir), log, state, "readings", READINGS)


def export_daily_features_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings' daily features as text, one folder per meter; return the exported rows."""
    features = source_daily_features(spark, data_dir, "readings")
    return export_features_csv(features, table_location(spark, f"export/daily_features_csv/run={new_run_id()}"))
