"""Delimited-text exchange: export feature tables, ingest the quarter-hour export file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.daily import DAILY_FEATURES
from ..sources.readings import INTERVAL_EXPORT_SCHEMA, parse_interval_start
from .output import write_table

ARRAY_FEATURES = ("peak_times_h", "peak_durations_h")


def shortest_decimal(col: Column) -> Column:
    """Text of a double that reads back as the same double, without a trailing '.0'."""
    return F.regexp_replace(col.cast("string"), r"\.0$", "")


def array_as_text(col: Column) -> Column:
    """Numbers joined by ';' in order; an empty array gives '' and NULL stays NULL."""
    return F.array_join(F.transform(col, shortest_decimal), ";")


def features_as_text(features: DataFrame) -> DataFrame:
    cols = [array_as_text(F.col(c)).alias(c) if c in ARRAY_FEATURES else F.col(c) for c in DAILY_FEATURES]
    return features.select("unique_id", "date", *cols)


def export_features_csv(features: DataFrame, path: str) -> DataFrame:
    """Write features as comma-separated text with a header, one folder and file per meter, into a new ``path``.

    Rows are dealt by meter first, so that the files do not grow with the number of tasks.
    Returns the exported rows (arrays as text).  NULL is written as an empty
    field and an empty string as a quoted empty field, so both survive a read.
    """
    out = features_as_text(features)
    (out.repartition("unique_id").write.mode("errorifexists").partitionBy("unique_id").option("header", True)
     .option("nullValue", "").option("emptyValue", '""').csv(path))
    return out


EXPORT_TEXT_SCHEMA = T.StructType([T.StructField(f.name, T.StringType()) for f in INTERVAL_EXPORT_SCHEMA.fields])


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """The quarter-hour export as delivered: ';'-separated UTF-8 text with a header line, every field as text.

    ``raw_line`` holds each line as it came, with its quotes and surplus fields.
    """
    header = ";".join(f.name for f in EXPORT_TEXT_SCHEMA.fields)
    lines = spark.read.text(path).where(F.col("value") != header)
    schema = ", ".join(f"{f.name} string" for f in EXPORT_TEXT_SCHEMA.fields)
    fields = F.from_csv("value", schema, {"sep": ";", "mode": "PERMISSIVE"})
    return lines.select(fields.alias("fields"), F.col("value").alias("raw_line")).select("fields.*", "raw_line")


def ingest_interval_export(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Validate the delivered export text, quarantine bad lines, store canonical readings.

    A line is bad when its interval start does not parse or its connection id is
    empty; an empty volume is a missing reading.  Bad lines go to
    ``<out_dir>/quarantine`` with the raw line; good lines become
    (unique_id, timestamp, y) Parquet in ``<out_dir>/readings``, which is returned.
    """
    text = read_export_text(spark, path)
    ts = parse_interval_start(F.col("datum_startuur"))
    volume = F.col("volume_afname_kwh")
    y = F.when(volume.isNull() | (F.trim(volume) == ""), F.lit(None).cast("double")).otherwise(
        volume.try_cast("double"))
    bad_volume = volume.isNotNull() & (F.trim(volume) != "") & volume.try_cast("double").isNull()
    ean_missing = F.col("ean_id").isNull() | (F.trim(F.col("ean_id")) == "")
    checked = text.select(
        F.col("ean_id").alias("unique_id"), ts.alias("timestamp"), y.alias("y"), "raw_line",
        F.when(ean_missing, F.lit("empty ean_id"))
        .when(ts.isNull(), F.lit("unparseable datum_startuur"))
        .when(bad_volume, F.lit("unparseable volume_afname_kwh")).alias("problem"),
    )
    write_table(checked.where(F.col("problem").isNotNull()).select("raw_line", "problem"), f"{out_dir}/quarantine")
    good = checked.where(F.col("problem").isNull()).select("unique_id", "timestamp", "y")
    return write_table(good, f"{out_dir}/readings")
