"""Customer segments, load-shape clusters and day-ahead forecasts of ``meter_readings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import clusters as C
from ..operators import daily as D
from ..operators import forecast as N
from ..operators import quality as Q
from ..operators import regularize as R
from ..operators import segments as S
from ..sources.readings import read_meter_readings
from .daily_jobs import READINGS, readings_profiles, write_daily_features
from .output import table_location, write_table


def _register(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/meter_register.parquet")


def _stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(readings_profiles(spark, data_dir), table_location(spark, "daily_profiles/readings"))


def segment_quality_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = Q.meter_quality_metrics(read_meter_readings(spark, data_dir))
    return S.segment_quality(metrics, _register(spark, data_dir))


def segment_load_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly load by segment; the profiles and daily features behind it are stored on the way."""
    profiles = _stored_profiles(spark, data_dir)
    features = write_daily_features(spark, D.daily_features(profiles, READINGS), "readings")
    return S.segment_load(features, profiles, _register(spark, data_dir), READINGS.slots)


def regional_peak_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly peak demand of each supply region, from readings without one-slot gaps; these are stored with their region."""
    readings = R.interpolate_gaps(read_meter_readings(spark, data_dir), READINGS.step_minutes)
    placed = S.with_entry_in_force(readings.where("y IS NOT NULL"), _register(spark, data_dir))
    stored = write_table(placed.select("region", "unique_id", "timestamp", "y"), table_location(spark, "regional_load/readings"))
    return write_table(S.regional_peaks(stored), table_location(spark, "regional_load/peaks"))


def cluster_load_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter's cluster; the clusters' centres and sizes are written as a table of their own."""
    shapes = write_table(C.load_shapes(readings_profiles(spark, data_dir), READINGS.slots),
                         table_location(spark, "load_clusters/shapes"))
    clustered = C.cluster_shapes(shapes)
    centres = write_table(C.cluster_centres(clustered, READINGS.slots), table_location(spark, "load_clusters/centres"))
    return write_table(C.with_centre_distance(clustered, centres), table_location(spark, "load_clusters/meters"))


def forecast_day_ahead_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's last complete day from what was read before it.

    The history is regularised without the target day's readings, since these
    would otherwise fill a gap at the end of the day before.  The typical days of
    the whole history are stored too, as forecasts of the days to come.
    """
    profiles = _stored_profiles(spark, data_dir)
    write_table(N.typical_days(profiles), table_location(spark, "forecast/next_days"))
    targets = write_table(N.forecast_targets(profiles), table_location(spark, "forecast/targets"))
    before = N.readings_before(read_meter_readings(spark, data_dir), targets)
    typical = N.typical_days(R.daily_profiles(before, READINGS.step_minutes))
    return write_table(N.compared_forecasts(typical, targets, profiles), table_location(spark, "forecast/day_ahead"))
