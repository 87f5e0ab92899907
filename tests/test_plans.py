"""Shape of the physical plans: no Python in the daily path, pruning at the scan."""

from __future__ import annotations

from wattframe.operators import daily as D
from wattframe.operators import quality as Q
from wattframe.operators import regularize as R
from wattframe.sources.readings import read_meter_readings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_features_run_without_python(spark, sf001):
    df = D.daily_features(R.daily_profiles(read_meter_readings(spark, sf001)))
    text = plan_text(df)
    assert not any(node in text for node in PYTHON_NODES)


def test_cleaning_runs_without_python(spark, sf001):
    text = plan_text(Q.clean_readings(read_meter_readings(spark, sf001)))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(Q.meter_quality_metrics(read_meter_readings(spark, sf001)))
    schemas = [line for line in text.split("\n") if "ReadSchema" in line or "struct<" in line]
    assert schemas and all("arrived_at" not in s and "reading_id" not in s for s in schemas)


def test_resume_filter_precedes_regularisation(spark, sf001):
    from wattframe.sources.readings import read_source

    readings = read_meter_readings(spark, sf001)
    log = read_source(spark, sf001, "completed_meters").where("dataset = 'readings'")
    todo = readings.join(log.select("unique_id"), "unique_id", "left_anti")
    text = plan_text(R.daily_profiles(todo))
    assert "LeftAnti" in text
