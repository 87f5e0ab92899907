"""Spark jobs against the DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck_query
from wattframe.plans import daily_jobs, quality_jobs, reference_sql as Q, series_jobs, source_jobs

CASES = [
    ("meter_quality_metrics", Q.METER_QUALITY_METRICS_SQL, quality_jobs.meter_quality_metrics_table),
    ("rejected_meters", Q.REJECTED_METERS_SQL, quality_jobs.rejected_meters_table),
    ("worst_meters", Q.WORST_METERS_SQL, quality_jobs.worst_meters_table),
    ("quality_report", Q.QUALITY_REPORT_SQL, quality_jobs.quality_report_job),
    ("drop_bad_meters", Q.DROP_BAD_METERS_SQL, quality_jobs.drop_bad_meters_table),
    ("flat_days", Q.FLAT_DAYS_SQL, quality_jobs.flat_days_table),
    ("drop_flat_days", Q.DROP_FLAT_DAYS_SQL, quality_jobs.drop_flat_days_table),
    ("impute_weekday_median", Q.IMPUTE_WEEKDAY_MEDIAN_SQL, quality_jobs.impute_weekday_median_table),
    ("clean_readings", Q.CLEAN_READINGS_SQL, quality_jobs.clean_readings_job),
    ("dedupe_readings", Q.DEDUPE_READINGS_SQL, daily_jobs.dedupe_readings_table),
    ("adapt_coded_readings", Q.ADAPT_CODED_READINGS_SQL, source_jobs.adapt_coded_readings_table),
    ("adapt_household_halfhours", Q.ADAPT_HOUSEHOLD_HALFHOURS_SQL, source_jobs.adapt_household_halfhours_table),
    ("adapt_building_hourly", Q.ADAPT_BUILDING_HOURLY_SQL, source_jobs.adapt_building_hourly_table),
    ("adapt_plant_hourly", Q.ADAPT_PLANT_HOURLY_SQL, source_jobs.adapt_plant_hourly_table),
    ("adapt_interval_export", Q.ADAPT_INTERVAL_EXPORT_SQL, source_jobs.adapt_interval_export_table),
    ("unparseable_household_values", Q.UNPARSEABLE_HOUSEHOLD_VALUES_SQL,
     quality_jobs.unparseable_household_values_table),
    ("canonical_readings_all_sources", Q.CANONICAL_READINGS_ALL_SOURCES_SQL, quality_jobs.canonical_readings_table),
    ("quality_by_source", Q.QUALITY_BY_SOURCE_SQL, quality_jobs.quality_by_source_table),
    ("standardize_series", Q.STANDARDIZE_SERIES_SQL, series_jobs.standardize_series_table),
    ("series_length", Q.SERIES_LENGTH_SQL, series_jobs.series_length_table),
    ("lumpiness", Q.LUMPINESS_SQL, series_jobs.lumpiness_table),
    ("stability", Q.STABILITY_SQL, series_jobs.stability_table),
    ("crossing_points", Q.CROSSING_POINTS_SQL, series_jobs.crossing_points_table),
]


@pytest.mark.parametrize("name,sql,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, job, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(job(spark, data_dir), duck_query(data_dir, sql))
