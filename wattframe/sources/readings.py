"""Declared schemas, readers and adapters for every delivery format.

Each source is read with its declared schema (the file's own schema is checked
against it first, so a renamed or retyped column fails fast instead of turning
into NULLs).  Adapters turn a source into canonical readings
``(unique_id, timestamp, y)``; with ``file_order=True`` they also carry ``seq``,
the row's position in the delivered files, which decides which of two
deliveries of the same meter and time came first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.regularize import nan_to_null

METER_READINGS_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("unique_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

CODED_READINGS_SCHEMA = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("time_code", T.LongType()),
    T.StructField("y", T.DoubleType()),
])

HOUSEHOLD_HALFHOURS_SCHEMA = T.StructType([
    T.StructField("lcl_id", T.StringType()),
    T.StructField("std_or_tou", T.StringType()),
    T.StructField("date_time", T.TimestampNTZType()),
    T.StructField("kwh_hh", T.StringType()),
])

BUILDING_HOURLY_SCHEMA = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("ds", T.TimestampNTZType()),
    T.StructField("y", T.DoubleType()),
])

PLANT_HOURLY_SCHEMA = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("y", T.DoubleType()),
])

INTERVAL_EXPORT_SCHEMA = T.StructType([
    T.StructField("ean_id", T.StringType()),
    T.StructField("datum_startuur", T.StringType()),
    T.StructField("volume_afname_kwh", T.DoubleType()),
    T.StructField("volume_injectie_kwh", T.DoubleType()),
    T.StructField("warmtepomp_indicator", T.IntegerType()),
    T.StructField("elektrisch_voertuig_indicator", T.IntegerType()),
    T.StructField("pv_installatie_indicator", T.IntegerType()),
    T.StructField("datum", T.StringType()),
    T.StructField("contract_categorie", T.StringType()),
    T.StructField("class_name", T.StringType()),
])

COMPLETED_METERS_SCHEMA = T.StructType([
    T.StructField("unique_id", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "meter_readings": METER_READINGS_SCHEMA,
    "coded_readings": CODED_READINGS_SCHEMA,
    "household_halfhours": HOUSEHOLD_HALFHOURS_SCHEMA,
    "building_hourly": BUILDING_HOURLY_SCHEMA,
    "plant_hourly": PLANT_HOURLY_SCHEMA,
    "interval_export": INTERVAL_EXPORT_SCHEMA,
    "completed_meters": COMPLETED_METERS_SCHEMA,
}

# Dataset name and sampling step (minutes) of each source table.
SOURCES = {
    "readings": ("meter_readings", 30),
    "coded": ("coded_readings", 30),
    "households": ("household_halfhours", 30),
    "buildings": ("building_hourly", 60),
    "plants": ("plant_hourly", 60),
    "export": ("interval_export", 15),
}

# Day-slot codes count days from this midnight.
CODED_EPOCH = "2007-01-01 00:00:00"

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Interval starts look like 2023-03-01T00:15:00.000000Z; the last character is a marker.
INTERVAL_START_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}$"
INTERVAL_START_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def validate_schema(actual: T.StructType, declared: T.StructType, table: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{table}: column {field.name!r} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


#: Bits of a position that count rows within a file; the others number up to eight million files.
ROW_BITS = 40
#: Files whose paths are sent to every task; more are left to the planner, which knows their size.
BROADCAST_FILES = 100_000


def file_positions(df: DataFrame) -> DataFrame:
    """Add ``seq``, which rises with the files of ``df`` in order of their paths, and within a file with its rows."""
    # local paths are listed with three slashes, and named with one where they are read
    files = sorted(f.replace("file:///", "file:/", 1) for f in df.inputFiles())
    row = F.col("_metadata.row_index")
    if len(files) < 2:
        return df.withColumn("seq", row)
    numbers = df.sparkSession.createDataFrame(list(enumerate(files)), "_number long, _listed string")
    if len(files) <= BROADCAST_FILES:
        numbers = F.broadcast(numbers)
    placed = df.withColumns({"_file": F.col("_metadata.file_path"), "_row": row})
    known = F.when(F.col("_number").isNull(), F.raise_error(F.concat(F.lit("unlisted file "), "_file")).cast("long"))
    seq = F.shiftleft(F.coalesce(F.col("_number"), known), ROW_BITS) + F.col("_row")
    return placed.join(numbers, F.col("_file") == F.col("_listed"), "left").select(*df.columns, seq.alias("seq"))


def read_table(spark: SparkSession, path: str, table: str, file_order: bool = False,
               validate: bool = True) -> DataFrame:
    """Read a source table with its declared schema; optionally add ``seq`` (:func:`file_positions`)."""
    schema = SCHEMAS[table]
    if validate:
        validate_schema(spark.read.parquet(path).schema, schema, table)
    df = spark.read.schema(schema).parquet(path)
    return file_positions(df) if file_order else df


def read_source(spark: SparkSession, data_dir: str, table: str, file_order: bool = False) -> DataFrame:
    return read_table(spark, table_path(data_dir, table), table, file_order)


def read_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """meter_readings with NaN readings turned into NULL."""
    df = read_source(spark, data_dir, "meter_readings")
    return df.withColumn("y", nan_to_null(F.col("y")))


def _keep(df: DataFrame, cols: list[Column]) -> DataFrame:
    if "seq" in df.columns:
        cols = cols + [F.col("seq")]
    return df.select(*cols)


def digits_to_id(col: Column) -> Column:
    """Numeric meter id from its digit text ('01043' and '1043' are both 1043)."""
    return F.trim(col).cast("bigint")


def adapt_coded_readings(df: DataFrame, epoch: str = CODED_EPOCH) -> DataFrame:
    """Decode day-slot codes: slot = code mod 100 - 1, day = code div 100; slots >= 48 dropped."""
    slot = (F.pmod(F.col("time_code"), F.lit(100)) - 1).cast("int")
    day = F.floor(F.col("time_code") / 100).cast("long")
    decoded = df.withColumn("_slot", slot).where(F.col("_slot") < 48)
    ts = F.timestamp_add("MINUTE", day * 1440 + F.col("_slot") * 30, F.lit(epoch).cast("timestamp_ntz"))
    return _keep(decoded, [digits_to_id(F.col("unique_id")).alias("unique_id"), ts.alias("timestamp"),
                           F.col("y")])


def parse_decimal_text(col: Column) -> Column:
    """Decimal value of trimmed text; NULL for empty, 'Null' or anything that is not a decimal number."""
    t = F.regexp_replace(col, r"^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def is_missing_marker(col: Column) -> Column:
    t = F.regexp_replace(col, r"^\s+|\s+$", "")
    return col.isNull() | (t == "") | (F.lower(t) == "null")


def adapt_household_halfhours(df: DataFrame) -> DataFrame:
    return _keep(df, [F.col("lcl_id").alias("unique_id"), F.col("date_time").alias("timestamp"),
                      parse_decimal_text(F.col("kwh_hh")).alias("y")])


def unparseable_household_values(df: DataFrame) -> DataFrame:
    """Rows whose value text is neither a decimal number nor a missing marker."""
    bad = ~is_missing_marker(F.col("kwh_hh")) & parse_decimal_text(F.col("kwh_hh")).isNull()
    return df.where(bad).select("lcl_id", "date_time", F.col("kwh_hh").alias("raw_value"))


def adapt_building_hourly(df: DataFrame) -> DataFrame:
    return _keep(df, [F.col("unique_id"), F.col("ds").alias("timestamp"), F.col("y")])


def adapt_plant_hourly(df: DataFrame) -> DataFrame:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return _keep(df, [digits_to_id(F.col("unique_id")).alias("unique_id"),
                      F.timestamp_add("SECOND", F.col("timestamp"), epoch).alias("timestamp"), F.col("y")])


def parse_interval_start(col: Column) -> Column:
    """Interval start text without its trailing marker, as naive time; NULL when it does not parse."""
    text = F.substring(col, F.lit(1), F.length(col) - 1)
    ok = text.rlike(INTERVAL_START_TEXT) & F.try_to_timestamp(text, F.lit(INTERVAL_START_FORMAT)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(text, F.lit(INTERVAL_START_FORMAT)))


def adapt_interval_export(df: DataFrame) -> DataFrame:
    return _keep(df, [F.col("ean_id").cast("string").alias("unique_id"),
                      parse_interval_start(F.col("datum_startuur")).alias("timestamp"),
                      F.col("volume_afname_kwh").alias("y")])


ADAPTERS = {
    "coded_readings": adapt_coded_readings,
    "household_halfhours": adapt_household_halfhours,
    "building_hourly": adapt_building_hourly,
    "plant_hourly": adapt_plant_hourly,
    "interval_export": adapt_interval_export,
}


def canonical_source(spark: SparkSession, data_dir: str, dataset: str, file_order: bool = True) -> DataFrame:
    """Canonical readings of one dataset; ``meter_readings`` keeps reading_id as its order column."""
    table, _ = SOURCES[dataset]
    if table == "meter_readings":
        return read_meter_readings(spark, data_dir)
    return ADAPTERS[table](read_source(spark, data_dir, table, file_order=file_order))


def canonical_readings_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six sources as one long table: dataset, unique_id (text), timestamp, y, step_minutes."""
    parts = []
    for dataset, (table, step) in SOURCES.items():
        df = canonical_source(spark, data_dir, dataset, file_order=False)
        parts.append(df.select(
            F.lit(dataset).alias("dataset"),
            F.col("unique_id").cast("string").alias("unique_id"),
            "timestamp",
            nan_to_null(F.col("y")).alias("y"),
            F.lit(step).alias("step_minutes"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
