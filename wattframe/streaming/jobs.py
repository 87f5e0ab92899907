"""Structured Streaming jobs over meter readings delivered as files in arrival order.

Each ``start_*`` function takes a streaming DataFrame of canonical readings
(``reading_id, unique_id, timestamp, y, arrived_at``), a result folder and a
checkpoint folder, and returns the started :class:`StreamingQuery`.  Results
survive restarts: state lives in the checkpoint, and every sink writes a new
attempt of a folder named after the batch id, of which readers take one, so a
replayed batch changes nothing.

Keyed change logs (quality metrics, daily energy) hold one folder per micro-batch
with the rows whose state changed; :func:`latest_per_key` reads the current
table from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..config import DailyParams
from ..functions.timecols import epoch_day, global_slot, is_on_grid, slot_timestamp
from ..operators import daily as D
from ..operators import regularize as R
from ..plans.output import latest_run, list_dirs, read_batches, read_latest, write_batch, write_table

READING_COLUMNS = ["reading_id", "unique_id", "timestamp", "y", "arrived_at"]

# Batch number under which the rows still open when a bounded input ends are written.
FINAL_BATCH = 2**62

# A reading is on time when it arrives by midnight three days after its date,
# i.e. within two days after the day ends.
CLOSE_AFTER_DAYS = 3


def close_at(ts: Column) -> Column:
    """Midnight CLOSE_AFTER_DAYS days after the reading's date (naive time)."""
    return F.date_add(F.to_date(ts), CLOSE_AFTER_DAYS).cast("timestamp_ntz")


def on_time(df: DataFrame) -> Column:
    return F.col("arrived_at") <= close_at(F.col("timestamp"))


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of a keyed change log: for each key, the row of the latest batch."""
    log = read_batches(spark, path)
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def start_dedupe(stream: DataFrame, result_path: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep, per (unique_id, timestamp), the delivery with the smallest reading_id.

    Every micro-batch writes its own first delivery per key, and
    :func:`read_dedupe` takes the first of those.  So nothing is held between
    batches, however many readings have been delivered.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("y", R.nan_to_null(F.col("y"))).select(*READING_COLUMNS)
        write_batch(R.dedupe_readings(rows), result_path, batch_id)

    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_dedupe(spark: SparkSession, result_path: str) -> DataFrame:
    return R.dedupe_readings(read_batches(spark, result_path).select(*READING_COLUMNS))


def start_quality_metrics(stream: DataFrame, result_path: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Per-meter running counts and time bounds, updated incrementally from every delivered row."""
    counts = stream.withColumn("y", R.nan_to_null(F.col("y"))).groupBy("unique_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("y").isNull()).alias("missing_rows"),
        F.count_if(F.col("y") == 0).alias("zero_rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return (counts.writeStream.outputMode("update").foreachBatch(_write_batch(result_path))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_quality_metrics(spark: SparkSession, result_path: str) -> DataFrame:
    cur = latest_per_key(spark, result_path, ["unique_id"])
    return cur.select(
        "unique_id", "rows",
        (F.lit(100.0) * F.col("missing_rows") / F.col("rows")).alias("missing_pct"),
        (F.lit(100.0) * F.col("zero_rows") / F.col("rows")).alias("zero_pct"),
        F.timestamp_diff("DAY", F.col("first_ts"), F.col("last_ts")).cast("int").alias("duration_days"),
    )


def start_daily_energy(stream: DataFrame, result_path: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Daily energy per meter from on-time rows, each meter-day written once its day is closed.

    The latest arrival is the clock that closes days.  Every micro-batch lands
    its on-time rows by date, its late rows as counts and its latest arrival,
    then writes the days that it closed.  An on-time row delivered out of order,
    after its day was written, leads to a new row for that meter-day, so the
    result does not depend on how deliveries are batched.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("y", R.nan_to_null(F.col("y"))).withColumn("date", F.to_date("timestamp"))
        _land_on_time(rows.where(on_time(rows)).select(*READING_COLUMNS, "date"), result_path, batch_id)
        write_batch(rows.where(~on_time(rows)).groupBy("unique_id", "date").agg(F.count(F.lit(1)).alias("late_rows")),
                    f"{result_path}/late", batch_id)
        write_batch(batch.agg(F.max("arrived_at").alias("arrived")), f"{result_path}/progress", batch_id)
        closed, before = _closed_dates(spark, result_path, batch_id)
        if closed is None:
            return
        landed = _on_time_rows(spark, result_path).where(F.col("date") <= F.lit(closed))
        days = landed
        if before is not None:
            own = landed.where((F.col("batch") == batch_id) & (F.col("date") <= F.lit(before)))
            oldest = own.agg(F.min("date")).first()[0]
            days = landed.where(F.col("date") > F.lit(before))
            if oldest is not None:
                again = landed.where(F.col("date").between(F.lit(oldest), F.lit(before))).join(
                    own.select("unique_id", "date").distinct(), ["unique_id", "date"], "left_semi")
                days = days.unionByName(again.select(*days.columns))
        write_batch(daily_energy_batch(days), f"{result_path}/closed", batch_id)

    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _land_on_time(timely: DataFrame, result_path: str, batch_id: int) -> None:
    # one file per date, however many tasks read the batch
    write_batch(timely.repartition("date"), f"{result_path}/ontime", batch_id, partition_by=["date"])


def _on_time_rows(spark: SparkSession, result_path: str) -> DataFrame:
    from ..sources.readings import METER_READINGS_SCHEMA

    return read_batches(spark, f"{result_path}/ontime",
                        T.StructType(METER_READINGS_SCHEMA.fields + [T.StructField("date", T.DateType())]))


def _closed_dates(spark: SparkSession, result_path: str, batch_id: int):
    """The last date closed after a batch and the last one closed before it (None if there is none).

    A row that arrives at the very midnight is still on time, so only a later one closes the date.
    """
    arrived = F.date_sub(F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("arrived"))), CLOSE_AFTER_DAYS)
    progress = read_batches(spark, f"{result_path}/progress", "arrived timestamp_ntz")
    return progress.agg(F.max(F.when(F.col("batch") <= batch_id, arrived)),
                        F.max(F.when(F.col("batch") < batch_id, arrived))).first()


def daily_energy_batch(rows: DataFrame) -> DataFrame:
    """The batch form of the daily energy totals over on-time rows (first delivery per timestamp)."""
    timely = rows.withColumn("y", R.nan_to_null(F.col("y"))).where(on_time(rows))
    first = R.dedupe_readings(timely.select("reading_id", "unique_id", "timestamp", "y"))
    return first.groupBy("unique_id", F.to_date("timestamp").alias("date")).agg(
        F.sum("y").alias("energy_kwh"), F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("y").isNull()).alias("missing"))


def finish_daily_energy(spark: SparkSession, result_path: str) -> None:
    """After a bounded input has been consumed, write the meter-days that no later arrival closed."""
    closed, _ = _closed_dates(spark, result_path, FINAL_BATCH)
    rows = _on_time_rows(spark, result_path)
    rest = rows.where(F.col("date") > F.lit(closed)) if closed is not None else rows
    write_table(daily_energy_batch(rest), f"{result_path}/drained")


def read_daily_energy(spark: SparkSession, result_path: str) -> DataFrame:
    keys = ["unique_id", "date"]
    energy = latest_per_key(spark, f"{result_path}/closed", keys)
    if latest_run(spark, f"{result_path}/drained"):
        drained = read_latest(spark, f"{result_path}/drained")
        energy = energy.unionByName(drained.join(energy.select(*keys), keys, "left_anti"))
    late = read_batches(spark, f"{result_path}/late").groupBy(*keys).agg(F.sum("late_rows").alias("late_rows"))
    return energy.join(late, keys, "full").select(
        *keys, "energy_kwh",
        F.coalesce("readings", F.lit(0)).cast("long").alias("readings"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
    )


def start_gap_alerts(stream: DataFrame, result_path: str, checkpoint: str, min_slots: int = 12, step_minutes: int = 30,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write one alert per meter and run of missing slots, once the date of its ``min_slots``-th slot is closed.

    Dates close as in :func:`start_daily_energy`.  A micro-batch that closes
    dates reads only their on-time rows and, per meter, the last valid slot
    before them, so an open gap is continued and a silent meter alerts as well.
    Files may come in any order: where on-time rows of a date that is closed already
    turn up, the alerts of their meters are found anew and replace the earlier ones.
    """
    spark = stream.sparkSession
    per_day = 1440 // step_minutes

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("y", R.nan_to_null(F.col("y"))).withColumn("date", F.to_date("timestamp"))
        timely = rows.where(on_time(rows)).select(*READING_COLUMNS, "date")
        _land_on_time(timely, result_path, batch_id)
        write_batch(batch.agg(F.max("arrived_at").alias("arrived")), f"{result_path}/progress", batch_id)
        closed, before = _closed_dates(spark, result_path, batch_id)
        if closed is None:
            return
        landed = _on_time_rows(spark, result_path).where(F.col("date") <= F.lit(closed))
        revised = timely.where(F.col("date") <= F.lit(before)).select("unique_id").distinct()
        if before is None:
            seen = spark.createDataFrame([], "unique_id string, slot long")
        else:
            anew = not revised.isEmpty()
            if closed == before and not anew:
                return
            log = read_batches(spark, f"{result_path}/valid", "unique_id string, slot long")
            seen = log.where(F.col("batch") < batch_id).groupBy("unique_id").agg(F.max_by("slot", "batch").alias("slot"))
            recent = landed.where(F.col("date") > F.lit(before))
            if anew:
                seen = seen.join(revised, "unique_id", "left_anti")
                recent = recent.join(revised, "unique_id", "left_anti").unionByName(landed.join(revised, "unique_id", "left_semi"))
            landed = recent
        kept = R.dedupe_readings(landed.select("reading_id", "unique_id", "timestamp", "y"))
        slot = global_slot(F.col("timestamp"), step_minutes)
        # a new meter's slots begin with its first reading, as if the slot before had been valid
        new = kept.groupBy("unique_id").agg((F.min(slot) - 1).alias("slot")).join(seen, "unique_id", "left_anti")
        valid = kept.where(F.col("y").isNotNull() & is_on_grid(F.col("timestamp"), step_minutes))
        known = seen.unionByName(new).unionByName(valid.select("unique_id", slot.alias("slot")))
        end = (epoch_day(F.lit(closed)) + 1) * per_day
        following = F.coalesce(F.lead("slot").over(Window.partitionBy("unique_id").orderBy("slot")), end)
        reached = F.col("slot") + min_slots
        alerts = known.withColumn("following", following).where(reached < F.col("following"))
        if before is not None:  # gaps that were long enough before have had their alert
            known_before = reached < (epoch_day(F.lit(before)) + 1) * per_day
            alerts = alerts.join(revised.withColumn("anew", F.lit(True)), "unique_id", "left").where(
                ~known_before | F.col("anew"))
        midnight = F.lit("1970-01-01").cast("date")
        alerts = alerts.select("unique_id", slot_timestamp(midnight, F.col("slot") + 1, step_minutes).alias("gap_start"),
                               slot_timestamp(midnight, reached, step_minutes).alias("reached_at"))
        alerts = alerts.withColumn("alert_at", close_at(F.col("reached_at")))
        # a row without a gap says that the meter's earlier alerts no longer count
        write_batch(alerts.unionByName(revised, allowMissingColumns=True), f"{result_path}/alerts", batch_id)
        write_batch(known.join(seen.withColumnRenamed("slot", "old"), "unique_id", "left")
                    .where("old IS NULL OR slot > old").groupBy("unique_id").agg(F.max("slot").alias("slot")),
                    f"{result_path}/valid", batch_id)

    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_gap_alerts(spark: SparkSession, result_path: str) -> DataFrame:
    log = read_batches(spark, f"{result_path}/alerts",
                       "unique_id string, gap_start timestamp_ntz, reached_at timestamp_ntz, alert_at timestamp_ntz")
    revised = log.where("gap_start IS NULL").groupBy("unique_id").agg(F.max("batch").alias("since"))
    current = log.where("gap_start IS NOT NULL").join(revised, "unique_id", "left").where("since IS NULL OR batch >= since")
    return current.drop("batch", "since")


def _closable_features(rows: DataFrame, bounds: DataFrame | None, closed_through: Column | None,
                       params: DailyParams, days_path: str) -> tuple[DataFrame, DataFrame | None]:
    """Features of complete days whose own data and neighbours can no longer change.

    A day qualifies when the next day is closed and, if its last slot is filled
    from a later reading, that reading lies in a closed day.  With
    ``closed_through`` NULL every complete day qualifies (the stream has ended).
    Also returns the complete days still waiting for a later reading; both are
    taken from the complete days, which are written under ``days_path``.
    """
    n = params.slots
    days = R.grid_days(rows, params.step_minutes, "reading_id", interpolate=False, bounds=bounds)
    complete = days.where(R.fillable_day(F.col("v_raw"), F.col("prev_tail"), F.col("lo_slot"),
                                          F.col("hi_slot"), n))
    waiting = None
    if closed_through is not None:
        next_day_closed = F.date_add("date", 1) <= closed_through
        needs_forward = F.get(F.col("v_raw"), F.lit(n - 1)).isNull()
        head_date = F.date_from_unix_date(F.floor(F.col("next_head.g") / n).cast("int"))
        forward_known = ~needs_forward | (F.col("next_head").isNotNull() & (head_date <= closed_through))
        closed = write_table(complete.where(next_day_closed).withColumn("final", forward_known), days_path)
        waiting = closed.where("NOT final").select("unique_id", "date")
        complete = closed.where("final")
    profiles = R.profiles_from_days(complete, n)
    return D.daily_features(profiles, params), waiting


def start_daily_features(stream: DataFrame, result_path: str, checkpoint: str, params: DailyParams = DailyParams(),
                         trigger: dict | None = None) -> StreamingQuery:
    """Append each meter-day's features once, when its data is closed.

    Every micro-batch lands its on-time rows under ``<result_path>/ontime``
    (partitioned by date), the meters' first and last reading times under
    ``<result_path>/bounds`` and its latest arrival time, then recomputes only
    the dates that can still change: from the day before the first day that
    became closable onwards, and for meters with days still waiting for a later
    reading from the day before the first of those, read through date-partition
    pruning.  Days that became final and
    were not written before are appended to ``<result_path>/features``.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        timely = batch.withColumn("y", R.nan_to_null(F.col("y"))).where(on_time(batch)) \
            .select(*READING_COLUMNS).withColumn("date", F.to_date("timestamp"))
        _land_on_time(timely, result_path, batch_id)
        write_batch(timely.groupBy("unique_id").agg(F.min("timestamp").alias("first_ts"),
                                                     F.max("timestamp").alias("last_ts")),
                    f"{result_path}/bounds", batch_id)
        write_batch(batch.agg(F.max("arrived_at").alias("arrived")), f"{result_path}/progress", batch_id)
        _emit(spark, result_path, params, batch_id, final=False)

    return (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def _meter_bounds(spark: SparkSession, result_path: str, step_minutes: int) -> DataFrame:
    """Grid bounds of every meter from the per-batch first and last reading times."""
    per_batch = read_batches(spark, f"{result_path}/bounds", "unique_id string, first_ts timestamp_ntz, "
                                                              "last_ts timestamp_ntz")
    agg = per_batch.groupBy("unique_id").agg(F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    return agg.select("unique_id", global_slot(F.col("first_ts"), step_minutes).alias("g_lo"),
                      global_slot(F.col("last_ts"), step_minutes).alias("g_hi"))


def _changeable(spark: SparkSession, result_path: str, batch_id: int, rows: DataFrame,
                start: Column) -> tuple[DataFrame, Column]:
    """Rows from ``start`` on, earlier ones of meters with days that wait for a later reading, and the first date of all.

    A waiting day needs its meter's rows from the day before it on, and no other meter's.
    """
    recent = rows.where(F.col("date") >= start)
    if not list_dirs(spark, f"{result_path}/waiting"):
        return recent, start
    waiting = read_batches(spark, f"{result_path}/waiting", "unique_id string, date date").where(F.col("batch") == batch_id - 1)
    meters = waiting.groupBy("unique_id").agg(F.date_sub(F.min("date"), 1).alias("since"))
    oldest = meters.agg(F.min("since")).first()[0]
    if oldest is None:
        return recent, start
    earlier = rows.where((F.col("date") < start) & (F.col("date") >= F.lit(oldest))).join(meters, "unique_id")
    return recent.unionByName(earlier.where("date >= since").select(*rows.columns)), F.least(start, F.lit(oldest))


def _emit(spark: SparkSession, result_path: str, params: DailyParams, batch_id: int, final: bool) -> None:
    from ..sources.readings import METER_READINGS_SCHEMA

    schema = T.StructType(METER_READINGS_SCHEMA.fields + [T.StructField("date", T.DateType())])
    rows = read_batches(spark, f"{result_path}/ontime", schema)
    closed_through = None
    bounds = None
    since = None
    if not final:
        progress = read_batches(spark, f"{result_path}/progress", "arrived timestamp_ntz")
        arrivals = progress.groupBy().agg(
            F.max("arrived").alias("now"),
            F.max(F.when(F.col("batch") < batch_id, F.col("arrived"))).alias("before")).first()
        if arrivals["now"] is None:
            return
        # The last fully closed date: its closing midnight is at or before the latest arrival.
        closed_through = F.date_sub(F.to_date(F.lit(arrivals["now"])), CLOSE_AFTER_DAYS)
        # Days that can change in this batch start at the first one not closable before it;
        # one day earlier feeds slot 0.
        if arrivals["before"] is not None:
            start = F.date_sub(F.to_date(F.lit(arrivals["before"])), CLOSE_AFTER_DAYS + 1)
            rows, since = _changeable(spark, result_path, batch_id, rows, start)
        bounds = _meter_bounds(spark, result_path, params.step_minutes)
    features, waiting = _closable_features(rows.select(*READING_COLUMNS), bounds, closed_through, params,
                                           f"{result_path}/days")
    written = f"{result_path}/features"
    if list_dirs(spark, written):
        done = read_batches(spark, written).select("unique_id", "date")
        if since is not None:
            done = done.where(F.col("date") >= since)
        features = features.join(done, ["unique_id", "date"], "left_anti")
        if waiting is not None:
            waiting = waiting.join(done, ["unique_id", "date"], "left_anti")
    write_batch(features, written, batch_id if not final else FINAL_BATCH)
    if waiting is not None:
        write_batch(waiting, f"{result_path}/waiting", batch_id)


def finish_daily_features(spark: SparkSession, result_path: str, params: DailyParams = DailyParams()) -> DataFrame:
    """After the whole input has been consumed, write the days still open and return the table."""
    _emit(spark, result_path, params, FINAL_BATCH, final=True)
    return read_batches(spark, f"{result_path}/features").drop("batch")


def read_arrivals(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Stream the reading files of ``folder`` in arrival order, ``files_per_batch`` files (None: all new ones) per micro-batch."""
    from ..sources.readings import METER_READINGS_SCHEMA

    reader = spark.readStream.schema(METER_READINGS_SCHEMA)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait until every query has consumed its available input and stopped; re-raise a failure."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))
