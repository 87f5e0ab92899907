"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a self-contained query over the source tables registered as
views under their own names.  The tests run them in DuckDB and compare the
results with the Spark jobs in this package, which are written independently.
"""

# Readings with NaN turned into NULL, shared by the quality queries.
_READINGS = """
readings AS (
  SELECT reading_id, unique_id, "timestamp",
         CASE WHEN isnan(y) THEN NULL ELSE y END AS y, arrived_at
  FROM meter_readings
)"""

_METRICS = _READINGS + """,
metrics AS (
  SELECT unique_id,
         count(*) AS "rows",
         100.0::DOUBLE * count(*) FILTER (WHERE y IS NULL) / count(*) AS missing_pct,
         100.0::DOUBLE * count(*) FILTER (WHERE y = 0) / count(*) AS zero_pct,
         CAST(date_diff('microsecond', min("timestamp"), max("timestamp")) // 86400000000 AS INTEGER)
           AS duration_days
  FROM readings GROUP BY unique_id
)"""

METER_QUALITY_METRICS_SQL = "WITH " + _METRICS + """
SELECT unique_id, "rows", missing_pct, zero_pct, duration_days FROM metrics
"""

REJECTED_METERS_SQL = "WITH " + _METRICS + """
SELECT unique_id, missing_pct >= 50 AS by_missing, zero_pct >= 99 AS by_zero, duration_days < 30 AS by_duration
FROM metrics
WHERE missing_pct >= 50 OR zero_pct >= 99 OR duration_days < 30
"""

_WORST = _METRICS + """,
worst AS (
  SELECT 'missing_pct' AS metric,
         CAST(row_number() OVER (ORDER BY missing_pct DESC, unique_id) AS INTEGER) AS "rank",
         unique_id, missing_pct AS value FROM metrics
  UNION ALL
  SELECT 'zero_pct', CAST(row_number() OVER (ORDER BY zero_pct DESC, unique_id) AS INTEGER),
         unique_id, zero_pct FROM metrics
  UNION ALL
  SELECT 'duration_days', CAST(row_number() OVER (ORDER BY duration_days, unique_id) AS INTEGER),
         unique_id, CAST(duration_days AS DOUBLE) FROM metrics
)"""

WORST_METERS_SQL = "WITH " + _WORST + """
SELECT metric, "rank", unique_id, value FROM worst WHERE "rank" <= 25
"""

QUALITY_REPORT_SQL = "WITH " + _WORST + """
SELECT m.unique_id, m."rows", m.missing_pct, m.zero_pct, m.duration_days,
       m.missing_pct >= 50 AS by_missing, m.zero_pct >= 99 AS by_zero, m.duration_days < 30 AS by_duration,
       (m.missing_pct >= 50 OR m.zero_pct >= 99 OR m.duration_days < 30) AS rejected,
       max(CASE WHEN w.metric = 'missing_pct' THEN w."rank" END) AS missing_rank,
       max(CASE WHEN w.metric = 'zero_pct' THEN w."rank" END) AS zero_rank,
       max(CASE WHEN w.metric = 'duration_days' THEN w."rank" END) AS duration_rank
FROM metrics m LEFT JOIN worst w ON w.unique_id = m.unique_id AND w."rank" <= 25
GROUP BY ALL
"""

DROP_BAD_METERS_SQL = "WITH " + _METRICS + """
SELECT r.reading_id, r.unique_id, r."timestamp", r.y, r.arrived_at
FROM readings r
WHERE r.unique_id NOT IN (
  SELECT unique_id FROM metrics WHERE missing_pct >= 50 OR zero_pct >= 99 OR duration_days < 30)
"""

_FLAT = """
flat AS (
  SELECT unique_id, CAST("timestamp" AS DATE) AS date, min(y) AS value, count(*) AS "rows"
  FROM {src}
  GROUP BY 1, 2
  HAVING min(y) = max(y)
)"""

FLAT_DAYS_SQL = "WITH " + _READINGS + "," + _FLAT.format(src="readings") + """
SELECT unique_id, date, value, "rows" FROM flat
"""

DROP_FLAT_DAYS_SQL = "WITH " + _READINGS + "," + _FLAT.format(src="readings") + """
SELECT r.reading_id, r.unique_id, r."timestamp", r.y, r.arrived_at
FROM readings r ANTI JOIN flat f ON f.unique_id = r.unique_id AND f.date = CAST(r."timestamp" AS DATE)
"""

_IMPUTED = """
medians AS (
  SELECT unique_id, dayofweek("timestamp") AS wd, median(y) AS med
  FROM {src} WHERE y IS NOT NULL GROUP BY 1, 2
),
imputed AS (
  SELECT r.reading_id, r.unique_id, r."timestamp", coalesce(r.y, m.med) AS y, r.arrived_at,
         (r.y IS NULL AND m.med IS NOT NULL) AS imputed
  FROM {src} r LEFT JOIN medians m ON m.unique_id = r.unique_id AND m.wd = dayofweek(r."timestamp")
)"""

IMPUTE_WEEKDAY_MEDIAN_SQL = "WITH " + _READINGS + "," + _IMPUTED.format(src="readings") + """
SELECT * FROM imputed
"""

CLEAN_READINGS_SQL = "WITH " + _METRICS + """,
kept AS (
  SELECT * FROM readings WHERE unique_id NOT IN (
    SELECT unique_id FROM metrics WHERE missing_pct >= 50 OR zero_pct >= 99 OR duration_days < 30)
),""" + _IMPUTED.format(src="kept") + "," + _FLAT.format(src="imputed") + """
SELECT i.* FROM imputed i
ANTI JOIN flat f ON f.unique_id = i.unique_id AND f.date = CAST(i."timestamp" AS DATE)
"""

DEDUPE_READINGS_SQL = "WITH " + _READINGS + """
SELECT reading_id, unique_id, "timestamp", y, arrived_at FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_id, "timestamp" ORDER BY reading_id) AS rn FROM readings)
WHERE rn = 1
"""

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_TRIMMED = r"regexp_replace(kwh_hh, '^\s+|\s+$', '', 'g')"

ADAPT_CODED_READINGS_SQL = """
SELECT CAST(unique_id AS BIGINT) AS unique_id,
       TIMESTAMP '2007-01-01 00:00:00' + to_minutes(CAST((time_code // 100) * 1440 + (time_code % 100 - 1) * 30
                                                    AS BIGINT)) AS "timestamp",
       y
FROM coded_readings WHERE time_code % 100 - 1 < 48
"""

ADAPT_HOUSEHOLD_HALFHOURS_SQL = f"""
SELECT lcl_id AS unique_id, date_time AS "timestamp",
       CASE WHEN regexp_matches({_TRIMMED}, {_DECIMAL}) THEN CAST({_TRIMMED} AS DOUBLE) END AS y
FROM household_halfhours
"""

UNPARSEABLE_HOUSEHOLD_VALUES_SQL = f"""
SELECT lcl_id, date_time, kwh_hh AS raw_value FROM household_halfhours
WHERE kwh_hh IS NOT NULL AND {_TRIMMED} <> '' AND lower({_TRIMMED}) <> 'null'
  AND NOT regexp_matches({_TRIMMED}, {_DECIMAL})
"""

ADAPT_BUILDING_HOURLY_SQL = """
SELECT unique_id, ds AS "timestamp", y FROM building_hourly
"""

ADAPT_PLANT_HOURLY_SQL = """
SELECT CAST(unique_id AS BIGINT) AS unique_id, TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp")
       AS "timestamp", y
FROM plant_hourly
"""

ADAPT_INTERVAL_EXPORT_SQL = """
SELECT ean_id AS unique_id,
       strptime(left(datum_startuur, length(datum_startuur) - 1), '%Y-%m-%dT%H:%M:%S.%f') AS "timestamp",
       volume_afname_kwh AS y
FROM interval_export
"""

_CANONICAL = f"""
canonical AS (
  SELECT 'readings' AS dataset, unique_id, "timestamp", CASE WHEN isnan(y) THEN NULL ELSE y END AS y,
         30 AS step_minutes FROM meter_readings
  UNION ALL
  SELECT 'coded', CAST(CAST(unique_id AS BIGINT) AS VARCHAR),
         TIMESTAMP '2007-01-01 00:00:00' + to_minutes(CAST((time_code // 100) * 1440 + (time_code % 100 - 1) * 30
                                                      AS BIGINT)),
         y, 30 FROM coded_readings WHERE time_code % 100 - 1 < 48
  UNION ALL
  SELECT 'households', lcl_id, date_time,
         CASE WHEN regexp_matches({_TRIMMED}, {_DECIMAL}) THEN CAST({_TRIMMED} AS DOUBLE) END, 30
  FROM household_halfhours
  UNION ALL
  SELECT 'buildings', unique_id, ds, y, 60 FROM building_hourly
  UNION ALL
  SELECT 'plants', CAST(CAST(unique_id AS BIGINT) AS VARCHAR),
         TIMESTAMP '1970-01-01 00:00:00' + to_seconds("timestamp"), y, 60 FROM plant_hourly
  UNION ALL
  SELECT 'export', ean_id,
         strptime(left(datum_startuur, length(datum_startuur) - 1), '%Y-%m-%dT%H:%M:%S.%f'),
         volume_afname_kwh, 15 FROM interval_export
)"""

CANONICAL_READINGS_ALL_SOURCES_SQL = "WITH " + _CANONICAL + """
SELECT dataset, unique_id, "timestamp", y, step_minutes FROM canonical
"""

QUALITY_BY_SOURCE_SQL = "WITH " + _CANONICAL + """,
m AS (
  SELECT dataset, unique_id, count(*) AS n,
         count(*) FILTER (WHERE y IS NULL) AS missing, count(*) FILTER (WHERE y = 0) AS zeros,
         100.0::DOUBLE * count(*) FILTER (WHERE y IS NULL) / count(*) AS missing_pct,
         100.0::DOUBLE * count(*) FILTER (WHERE y = 0) / count(*) AS zero_pct,
         date_diff('microsecond', min("timestamp"), max("timestamp")) // 86400000000 AS duration_days
  FROM canonical GROUP BY 1, 2
)
SELECT dataset, count(*) AS meters, sum(n) AS "rows",
       100.0::DOUBLE * sum(missing) / sum(n) AS missing_pct, 100.0::DOUBLE * sum(zeros) / sum(n) AS zero_pct,
       count(*) FILTER (WHERE missing_pct >= 50) AS rejected_missing,
       count(*) FILTER (WHERE zero_pct >= 99) AS rejected_zero,
       count(*) FILTER (WHERE duration_days < 30) AS rejected_duration,
       count(*) FILTER (WHERE missing_pct >= 50 OR zero_pct >= 99 OR duration_days < 30) AS rejected
FROM m GROUP BY dataset
"""

_STANDARDIZED = "WITH " + _METRICS + """,
kept AS (
  SELECT * FROM readings WHERE unique_id NOT IN (
    SELECT unique_id FROM metrics WHERE missing_pct >= 50 OR zero_pct >= 99 OR duration_days < 30)
),""" + _IMPUTED.format(src="kept") + "," + _FLAT.format(src="imputed") + """,
clean AS (
  SELECT i.* FROM imputed i
  ANTI JOIN flat f ON f.unique_id = i.unique_id AND f.date = CAST(i."timestamp" AS DATE)
),
moments AS (
  SELECT unique_id, count(*) AS n, count(y) AS nv, avg(y) AS mu, stddev_samp(y) AS sd FROM clean GROUP BY 1
),
series AS (
  SELECT c.unique_id,
         row_number() OVER (PARTITION BY c.unique_id ORDER BY c."timestamp", c.reading_id) AS t,
         c."timestamp", c.y,
         CASE WHEN m.nv = m.n AND m.n >= 2 AND m.sd > 0 THEN (c.y - m.mu) / m.sd END AS z
  FROM clean c JOIN moments m USING (unique_id)
)"""

STANDARDIZE_SERIES_SQL = _STANDARDIZED + """
SELECT unique_id, t, "timestamp", y, z FROM series
"""

SERIES_LENGTH_SQL = _STANDARDIZED + """
SELECT unique_id, count(*) AS series_length FROM series GROUP BY 1
"""

_TILES = _STANDARDIZED + """,
tiles AS (
  SELECT unique_id, (t - 1) // 48 AS tile, count(*) AS n, var_samp(z) AS v, avg(z) AS mu
  FROM series GROUP BY 1, 2
),
per_meter AS (
  SELECT s.unique_id, count(s.z) = count(*) AS defined FROM series s GROUP BY 1
),
full_tiles AS (
  SELECT unique_id, count(*) AS k, var_samp(v) AS lump, var_samp(mu) AS stab
  FROM tiles WHERE n = 48 GROUP BY 1
)"""

LUMPINESS_SQL = _TILES + """
SELECT p.unique_id, CASE WHEN p.defined THEN (CASE WHEN coalesce(f.k, 0) >= 2 THEN f.lump ELSE 0.0 END) END
       AS lumpiness
FROM per_meter p LEFT JOIN full_tiles f USING (unique_id)
"""

STABILITY_SQL = _TILES + """
SELECT p.unique_id, CASE WHEN p.defined THEN (CASE WHEN coalesce(f.k, 0) >= 2 THEN f.stab ELSE 0.0 END) END
       AS stability
FROM per_meter p LEFT JOIN full_tiles f USING (unique_id)
"""

CROSSING_POINTS_SQL = _STANDARDIZED + """,
med AS (SELECT unique_id, median(z) AS m, count(z) = count(*) AS defined FROM series GROUP BY 1),
flags AS (
  SELECT s.unique_id, s.t, s.z <= med.m AS a, med.defined FROM series s JOIN med USING (unique_id)
),
pairs AS (
  SELECT unique_id, defined, a, lead(a) OVER (PARTITION BY unique_id ORDER BY t) AS a_next FROM flags
)
SELECT unique_id,
       CASE WHEN bool_and(defined) THEN count(*) FILTER (WHERE a_next IS NOT NULL AND a <> a_next) END
       AS crossing_points
FROM pairs GROUP BY 1
"""
