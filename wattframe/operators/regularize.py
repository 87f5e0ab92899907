"""Regularisation: dedupe, grid alignment, one-slot interpolation, daily profiles.

Input is a canonical readings frame ``(unique_id, timestamp, y, <order column>)``
where the order column says which delivery came first (``reading_id`` for
``meter_readings``, file position for the other sources).

Scale notes
-----------
* Off-grid readings never reach a shuffle on the profile path: they are
  filtered at the scan and only contribute to the per-meter bounds, which are
  a partially aggregated ``min``/``max``.
* Deduplication is a hash aggregate on ``(unique_id, timestamp)`` with
  ``min_by``, which holds one row per key however often it was delivered.  Its
  map-side partial aggregation collapses repeated deliveries before the exchange;
  readings of large tables are dealt to more tasks first, which bounds the keys
  that a task holds.
* Day assembly groups at most ``slots`` rows per ``(unique_id, date)``.
* The only per-meter window runs over *day rows* (one per meter-day), so its
  partition size is bounded by a meter's span in days, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.arrays import let, slots_sum
from ..functions.timecols import (
    epoch_day,
    global_slot,
    is_on_grid,
    slot_of_day,
    slot_timestamp,
)


def nan_to_null(col: Column) -> Column:
    """NaN becomes NULL; NULL and numbers pass through."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


#: Rows that a task takes, on average, where the session's shuffle partitions would hold more.
TASK_ROWS = 1 << 20


def dealt(rows: DataFrame, keys: list[str], task_rows: int | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` to tasks of about ``task_rows`` (TASK_ROWS) rows, or unchanged if those are no more than the session's."""
    tasks = rows.count() // (task_rows or TASK_ROWS)
    few = tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return rows if few else rows.repartition(tasks, *keys)


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks that keep all cores busy and take about TASK_ROWS rows each, on average, or fewer."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions", "200")), rows // TASK_ROWS)


def dedupe_readings(readings: DataFrame, order_col: str = "reading_id") -> DataFrame:
    """Keep the first delivery per (unique_id, timestamp): the row with the smallest ``order_col``.

    The first delivery wins even when its ``y`` is missing.  Exact copies share
    ``order_col`` and collapse to one row.  Columns keep their input order.
    """
    keys = ["unique_id", "timestamp"]
    rest = [c for c in readings.columns if c not in keys]
    # One min_by per column keeps every aggregation buffer a primitive, so Spark
    # plans a hash aggregate (with map-side combining) instead of a sort.
    aggs = [(F.min(c) if c == order_col else F.min_by(c, F.col(order_col))).alias(c) for c in rest]
    return dealt(readings, keys).groupBy(*keys).agg(*aggs).select(*readings.columns)


def meter_bounds(readings: DataFrame, step_minutes: int) -> DataFrame:
    """Per meter, the first and last grid slot (global slot index) spanned by its readings."""
    return readings.groupBy("unique_id").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    ).select(
        "unique_id",
        global_slot(F.col("first_ts"), step_minutes).alias("g_lo"),
        global_slot(F.col("last_ts"), step_minutes).alias("g_hi"),
    )


def _day_rows(readings: DataFrame, step_minutes: int, order_col: str) -> DataFrame:
    """One row per meter-day that holds at least one on-grid reading.

    Columns: unique_id, date, base (global slot of the day's slot 0), v_raw
    (array of ``slots`` values, NULL where missing or absent), valid (count of
    non-NULL values).
    """
    n = 1440 // step_minutes
    on_grid = readings.where(is_on_grid(F.col("timestamp"), step_minutes)).select(
        "unique_id", "timestamp", "y", order_col
    )
    first = dedupe_readings(on_grid, order_col)
    cells = first.select(
        "unique_id",
        F.to_date("timestamp").alias("date"),
        slot_of_day(F.col("timestamp"), step_minutes).alias("slot"),
        "y",
    )
    days = cells.groupBy("unique_id", "date").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "y"))).alias("cells"),
        F.count("y").alias("valid"),
    )
    return days.select(
        "unique_id",
        "date",
        (epoch_day(F.col("date")).cast("long") * n).alias("base"),
        let(F.col("cells"), lambda m: F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                                                  lambda i: F.try_element_at(m, i))).alias("v_raw"),
        "valid",
    )


def _neighbour_sql(staged: DataFrame, cols: list[str], n: int) -> DataFrame:
    """Add cross-day context from a per-meter window over day rows.

    prev_tail: value of the slot just before slot 0 when that slot is valid;
    next_head: struct(g, y) of the first valid reading after this day;
    next_first_valid: whether the slot just after the last slot is valid.
    """
    spec = "PARTITION BY unique_id ORDER BY date"
    return staged.selectExpr(
        *cols,
        f"CASE WHEN lag(base) OVER ({spec}) = base - {n} THEN lag(_tail) OVER ({spec}) END AS prev_tail",
        f"lead(_head) IGNORE NULLS OVER ({spec}) AS next_head",
        f"coalesce(lead(base) OVER ({spec}) = base + {n} AND get(lead(v_raw) OVER ({spec}), 0) IS NOT NULL, false)"
        " AS next_first_valid",
    )


def _interpolated(v_raw: Column, base: Column, g_lo: Column, g_hi: Column,
                  prev_tail: Column, next_head: Column, n: int) -> Column:
    """Array of the day's values after one-slot linear interpolation (NULL off grid)."""
    def fill_with(valid_idx):
        def fill(x, i):
            g = base + i
            prev = F.when(i > 0, F.get(v_raw, i - 1)).otherwise(prev_tail)
            j = F.array_min(F.filter(valid_idx, lambda k: k > i))
            nxt = (
                F.when(j.isNotNull(), prev + (F.get(v_raw, j) - prev) / ((j - i) + 1))
                .when(next_head.isNotNull(), prev + (next_head["y"] - prev) / ((next_head["g"] - g) + 1))
                .otherwise(prev)
            )
            return (
                F.when(x.isNotNull(), x)
                .when((g < g_lo) | (g > g_hi), F.lit(None).cast("double"))
                .when(prev.isNull(), F.lit(None).cast("double"))
                .otherwise(nxt)
            )

        return F.transform(v_raw, fill)

    return let(F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.get(v_raw, k).isNotNull()), fill_with)


def fillable_day(v_raw: Column, prev_tail: Column, lo_slot: Column, hi_slot: Column, n: int) -> Column:
    """True when the day spans the whole grid range and every NULL slot follows a valid one.

    Exactly the days that are complete after one-slot interpolation, found
    without computing the interpolated values.
    """
    return (lo_slot == 0) & (hi_slot == n - 1) & F.forall(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.get(v_raw, i).isNotNull()
        | F.when(i > 0, F.get(v_raw, i - 1).isNotNull()).otherwise(prev_tail.isNotNull()),
    )


def grid_days(readings: DataFrame, step_minutes: int = 30, order_col: str = "reading_id",
              all_days: bool = False, interpolate: bool = True, bounds: DataFrame | None = None) -> DataFrame:
    """Day rows of each meter's grid with raw and interpolated values.

    With ``all_days`` every date between a meter's first and last grid slot gets
    a row (needed for long-form grid output); otherwise only dates holding an
    on-grid reading (enough for complete days).

    Columns: unique_id, date, base, g_lo, g_hi, v_raw, v_fill, valid, prev_tail,
    next_head, next_first_valid, lo_slot, hi_slot (slot range of the day on the grid).

    ``bounds`` (unique_id, g_lo, g_hi) replaces the bounds found in ``readings``
    when only a window of a meter's readings is passed in.
    """
    n = 1440 // step_minutes
    if bounds is None:
        bounds = meter_bounds(readings, step_minutes)
    days = _day_rows(readings, step_minutes, order_col)
    if all_days:
        calendar = bounds.select(
            "unique_id",
            F.explode(
                F.sequence(
                    F.date_from_unix_date(F.floor(F.col("g_lo") / n).cast("int")),
                    F.date_from_unix_date(F.floor(F.col("g_hi") / n).cast("int")),
                )
            ).alias("date"),
        )
        days = calendar.join(days, ["unique_id", "date"], "left").select(
            "unique_id",
            "date",
            (epoch_day(F.col("date")).cast("long") * n).alias("base"),
            F.coalesce(F.col("v_raw"), F.array_repeat(F.lit(None).cast("double"), n)).alias("v_raw"),
            F.coalesce(F.col("valid"), F.lit(0).cast("long")).alias("valid"),
        )
    days = days.join(bounds, "unique_id")
    ctx = _neighbour_sql(
        days.withColumn(
            "_head",
            F.when(
                F.col("valid") > 0,
                F.struct(
                    (F.col("base") + F.array_position(F.transform("v_raw", lambda x: x.isNotNull()), True) - 1)
                    .alias("g"),
                    F.get(F.col("v_raw"),
                          (F.array_position(F.transform("v_raw", lambda x: x.isNotNull()), True) - 1).cast("int"))
                    .alias("y"),
                ),
            ),
        ).withColumn("_tail", F.get(F.col("v_raw"), F.lit(n - 1))),
        ["unique_id", "date", "base", "g_lo", "g_hi", "v_raw", "valid"],
        n,
    )
    out = ctx.select(
        "*",
        F.greatest(F.lit(0), F.col("g_lo") - F.col("base")).cast("int").alias("lo_slot"),
        F.least(F.lit(n - 1), F.col("g_hi") - F.col("base")).cast("int").alias("hi_slot"),
    )
    if interpolate:
        out = out.withColumn("v_fill", _interpolated(F.col("v_raw"), F.col("base"), F.col("g_lo"), F.col("g_hi"),
                                                     F.col("prev_tail"), F.col("next_head"), n))
    return out


def profiles_from_days(days: DataFrame, n: int) -> DataFrame:
    """Interpolated profile (v, day_sum) of day rows already known to be complete."""
    filled = _interpolated(F.col("v_raw"), F.col("base"), F.col("g_lo"), F.col("g_hi"),
                           F.col("prev_tail"), F.col("next_head"), n)
    out = days.select("unique_id", "date", filled.alias("v"))
    return out.withColumn("day_sum", slots_sum("v", list(range(n))))


def daily_profiles(readings: DataFrame, step_minutes: int = 30, order_col: str = "reading_id") -> DataFrame:
    """One row per meter and complete day: every slot on the grid and non-NULL after interpolation.

    Columns: unique_id, date, v (array of ``1440/step`` doubles in slot order), day_sum.
    """
    n = 1440 // step_minutes
    days = grid_days(readings, step_minutes, order_col, interpolate=False)
    done = days.where(fillable_day(F.col("v_raw"), F.col("prev_tail"), F.col("lo_slot"), F.col("hi_slot"), n))
    return profiles_from_days(done, n)


def align_to_grid(readings: DataFrame, step_minutes: int = 30, order_col: str = "reading_id") -> DataFrame:
    """Every grid slot of every meter, first to last reading, absent slots as NULL.

    Columns: unique_id, timestamp, date, slot, y.
    """
    days = grid_days(readings, step_minutes, order_col, all_days=True)
    return _explode_slots(days, step_minutes, with_fill=False)


def interpolate_gaps(readings: DataFrame, step_minutes: int = 30, order_col: str = "reading_id") -> DataFrame:
    """Grid rows after filling the first slot of each gap by linear interpolation.

    Columns: unique_id, timestamp, date, slot, y, filled.
    """
    days = grid_days(readings, step_minutes, order_col, all_days=True)
    return _explode_slots(days, step_minutes, with_fill=True)


def _explode_slots(days: DataFrame, step_minutes: int, with_fill: bool) -> DataFrame:
    def cell(i):
        fields = [i.alias("slot"), F.get(F.col("v_raw"), i).alias("y_raw")]
        if with_fill:
            fields.append(F.get(F.col("v_fill"), i).alias("y_fill"))
        return F.struct(*fields)

    rows = days.select(
        "unique_id", "date", F.inline(F.transform(F.sequence("lo_slot", "hi_slot"), cell))
    )
    out = [
        "unique_id",
        slot_timestamp(F.col("date"), F.col("slot"), step_minutes).alias("timestamp"),
        "date",
        "slot",
    ]
    if with_fill:
        out += [F.col("y_fill").alias("y"), (F.col("y_raw").isNull() & F.col("y_fill").isNotNull()).alias("filled")]
    else:
        out += [F.col("y_raw").alias("y")]
    return rows.select(*out)


def gap_runs(readings: DataFrame, step_minutes: int = 30, order_col: str = "reading_id") -> DataFrame:
    """Every maximal run of NULL grid slots per meter, before interpolation.

    Starts and ends are found per day from the day array and its neighbours;
    a per-meter window over the (few) gap events pairs each start with its end.
    Columns: unique_id, gap_start, gap_end, slots, leading, trailing.
    """
    n = 1440 // step_minutes
    days = grid_days(readings, step_minutes, order_col, all_days=True, interpolate=False)
    v = F.col("v_raw")

    def missing(i):
        return F.get(v, i).isNull()

    starts = F.filter(
        F.sequence("lo_slot", "hi_slot"),
        lambda i: missing(i) & F.when(i == F.col("lo_slot"),
                                       (F.col("base") + i == F.col("g_lo")) | F.col("prev_tail").isNotNull()
                                       ).otherwise(~missing(i - 1)),
    )
    ends = F.filter(
        F.sequence("lo_slot", "hi_slot"),
        lambda i: missing(i) & F.when(i == F.col("hi_slot"),
                                       (F.col("base") + i == F.col("g_hi")) | F.col("next_first_valid")
                                       ).otherwise(~missing(i + 1)),
    )
    events = days.select(
        "unique_id", "g_lo", "g_hi",
        F.inline(F.concat(
            F.transform(starts, lambda i: F.struct((F.col("base") + i).alias("g"), F.lit(0).alias("kind"))),
            F.transform(ends, lambda i: F.struct((F.col("base") + i).alias("g"), F.lit(1).alias("kind"))),
        )),
    )
    paired = events.selectExpr(
        "unique_id", "g_lo", "g_hi", "g", "kind",
        "CASE WHEN kind = 0 THEN "
        "  CASE WHEN lead(kind) OVER (PARTITION BY unique_id ORDER BY g, kind) = 1"
        "       THEN lead(g) OVER (PARTITION BY unique_id ORDER BY g, kind) END END AS g_end",
    ).where("kind = 0")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return paired.select(
        "unique_id",
        F.timestamp_add("MINUTE", F.col("g") * step_minutes, epoch).alias("gap_start"),
        F.timestamp_add("MINUTE", F.col("g_end") * step_minutes, epoch).alias("gap_end"),
        (F.col("g_end") - F.col("g") + 1).cast("int").alias("slots"),
        (F.col("g") == F.col("g_lo")).alias("leading"),
        (F.col("g_end") == F.col("g_hi")).alias("trailing"),
    )


def complete_day_counts(readings: DataFrame, step_minutes: int = 30, order_col: str = "reading_id") -> DataFrame:
    """Per meter: grid slots, valid slots, grid days, complete days before and after interpolation."""
    n = 1440 // step_minutes
    bounds = meter_bounds(readings, step_minutes)
    days = grid_days(readings, step_minutes, order_col, interpolate=False)
    full_range = (F.col("lo_slot") == 0) & (F.col("hi_slot") == n - 1)
    per_meter = days.groupBy("unique_id").agg(
        F.sum("valid").alias("valid_slots"),
        F.count_if(full_range & (F.col("valid") == n)).alias("complete_before"),
        F.count_if(fillable_day(F.col("v_raw"), F.col("prev_tail"), F.col("lo_slot"), F.col("hi_slot"), n))
        .alias("complete_after"),
    )
    return bounds.join(per_meter, "unique_id", "left").select(
        "unique_id",
        (F.col("g_hi") - F.col("g_lo") + 1).alias("grid_slots"),
        F.coalesce(F.col("valid_slots"), F.lit(0)).cast("long").alias("valid_slots"),
        (F.floor(F.col("g_hi") / n) - F.floor(F.col("g_lo") / n) + 1).cast("long").alias("grid_days"),
        F.coalesce(F.col("complete_before"), F.lit(0)).cast("long").alias("complete_before"),
        F.coalesce(F.col("complete_after"), F.lit(0)).cast("long").alias("complete_after"),
    )
