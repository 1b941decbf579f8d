r"""Reference SQL (DuckDB dialect) for the batch sensor jobs.

The statements run over ``sensor_messages`` registered as a view. DuckDB's
JSON reader does not accept the bare ``NaN`` token sensors may write, so the
payload CTE first rewrites a bare ``NaN`` member value into a marker string
and maps that marker back to NaN when reading numbers.
"""

# Payload fields as silver holds them: text members as text (numbers and
# other JSON as their text), number members as doubles, anything else NULL.
_TEXT = """CASE json_type(j, '$.{f}') WHEN 'VARCHAR' THEN j->>'$.{f}' WHEN 'NULL' THEN NULL
           ELSE CAST(json_extract(j, '$.{f}') AS VARCHAR) END AS {f}"""
_NUMBER = """CASE WHEN json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                THEN CAST(j->>'$.{f}' AS DOUBLE)
                WHEN json_type(j, '$.{f}') = 'VARCHAR' AND j->>'$.{f}' = '__nan__' THEN CAST('NaN' AS DOUBLE)
           END AS {f}"""

_FIELDS = ",\n    ".join(
    [_TEXT.replace("{f}", f) for f in ("sensor_id", "device_id", "location", "ts")]
    + [_NUMBER.replace("{f}", f) for f in ("temperature", "humidity", "lat", "lon")]
)

SILVER_CTE = (
    r"""
decoded AS (
  SELECT *, try(decode(value)) AS txt FROM sensor_messages),
masked AS (
  SELECT *, regexp_replace(txt, '(:\s*-?)NaN(\s*[,}])', '\1"__nan__"\2', 'g') AS mtxt FROM decoded),
parsed AS (
  SELECT *, CASE WHEN mtxt IS NOT NULL AND json_valid(mtxt) AND json_type(CAST(mtxt AS JSON)) = 'OBJECT'
                 THEN CAST(mtxt AS JSON) END AS j
  FROM masked),
fields AS (
  SELECT key, topic, "partition", "offset", "timestamp", timestampType, j, value, txt,
    """
    + _FIELDS
    + r"""
  FROM parsed),
silver AS (
  SELECT key, topic, "partition", "offset", "timestamp", timestampType,
         sensor_id, device_id, location, ts, temperature, humidity, lat, lon
  FROM fields)"""
)

# ISO-8601 time with 'T', 1-6 fraction digits and a zone, as a UTC instant.
TYPED_CTE = (
    SILVER_CTE
    + r""",
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})') THEN
      try_strptime(substr(ts, 1, 19), '%Y-%m-%dT%H:%M:%S')
      + to_microseconds(CAST(rpad(regexp_extract(ts, '\.(\d{1,6})', 1), 6, '0') AS BIGINT))
      - CASE WHEN ts LIKE '%Z' THEN INTERVAL 0 MINUTE
             ELSE to_minutes((CASE WHEN substr(ts, -6, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr(ts, -5, 2) AS BIGINT) * 60 + CAST(substr(ts, -2, 2) AS BIGINT))) END
    END AS event_time
  FROM silver),
typed AS (
  SELECT try(decode(key)) AS key_text, topic, "partition", "offset", "timestamp",
         coalesce(sensor_id, try(decode(key))) AS sensor_id, device_id, coalesce(location, 'unknown') AS location,
         event_time, temperature, humidity, lat, lon
  FROM timed)"""
)

SENSORS_SILVER_SQL = "WITH " + SILVER_CTE + "\nSELECT * FROM silver"

SENSORS_SILVER_TYPED_SQL = "WITH " + TYPED_CTE + "\nSELECT * FROM typed"

SENSOR_HEAVY_HITTERS_SQL = """
WITH counts AS (SELECT key, count(*) AS messages FROM sensor_messages GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, decode(key) ASC NULLS LAST) AS INTEGER) AS rank,
       decode(key) AS key_text, messages,
       messages / (SELECT count(*) FROM sensor_messages) AS share
FROM counts QUALIFY rank <= 20
"""

SENSOR_PARTITION_SKEW_SQL = """
WITH per_key AS (
  SELECT topic, "partition", key, count(*) AS n FROM sensor_messages GROUP BY topic, "partition", key),
top AS (
  SELECT topic, "partition", count(key) AS distinct_keys,
         coalesce(max(n) FILTER (WHERE key IS NOT NULL), 0) AS top_key_messages
  FROM per_key GROUP BY topic, "partition"),
base AS (
  SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
         min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
  FROM sensor_messages GROUP BY topic, "partition")
SELECT b.topic, b."partition", b.messages, t.distinct_keys, t.top_key_messages,
       t.top_key_messages / b.messages AS top_key_share, b.min_offset, b.max_offset,
       b.first_timestamp, b.last_timestamp
FROM base b JOIN top t ON b.topic = t.topic AND b."partition" = t."partition"
"""

SENSOR_OFFSET_GAPS_SQL = """
WITH offsets AS (SELECT DISTINCT topic, "partition", "offset" FROM sensor_messages),
nexts AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM offsets)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM nexts WHERE nxt - "offset" > 1
"""

SENSOR_REDELIVERY_DEDUP_SQL = """
WITH firsts AS (
  SELECT * FROM sensor_messages WHERE value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, key, value ORDER BY "timestamp", "partition", "offset") = 1),
nulls AS (SELECT DISTINCT * FROM sensor_messages WHERE value IS NULL)
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM firsts
UNION ALL
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM nulls
"""

SENSOR_HOURLY_STATS_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT sensor_id, date_trunc('hour', event_time) AS hour_start, count(*) AS readings,
       min(temperature) FILTER (WHERE NOT isnan(temperature)) AS min_temperature,
       max(temperature) FILTER (WHERE NOT isnan(temperature)) AS max_temperature,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS mean_temperature,
       min(humidity) FILTER (WHERE NOT isnan(humidity)) AS min_humidity,
       max(humidity) FILTER (WHERE NOT isnan(humidity)) AS max_humidity,
       avg(humidity) FILTER (WHERE NOT isnan(humidity)) AS mean_humidity
FROM typed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""
)

SENSOR_ARRIVAL_LAG_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
lagged AS (
  SELECT sensor_id, (epoch_us(CAST("timestamp" AS TIMESTAMP)) - epoch_us(event_time)) / 1000000.0 AS lag
  FROM typed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL)
SELECT sensor_id, count(*) AS readings, avg(lag) AS mean_lag_seconds, min(lag) AS min_lag_seconds,
       max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag > 600) AS late_readings,
       count(*) FILTER (WHERE lag < 0) AS ahead_readings
FROM lagged GROUP BY sensor_id
"""
)

SENSOR_OUT_OF_RANGE_ALERTS_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
cells AS (
  SELECT sensor_id, event_time, "partition", "offset", 'temperature' AS measurement, temperature AS reading FROM typed
  UNION ALL SELECT sensor_id, event_time, "partition", "offset", 'humidity', humidity FROM typed
  UNION ALL SELECT sensor_id, event_time, "partition", "offset", 'lat', lat FROM typed
  UNION ALL SELECT sensor_id, event_time, "partition", "offset", 'lon', lon FROM typed)
SELECT * FROM cells
WHERE reading IS NOT NULL AND (isnan(reading)
   OR (measurement = 'temperature' AND (reading < 10 OR reading > 40))
   OR (measurement = 'humidity' AND (reading < 20 OR reading > 95))
   OR (measurement = 'lat' AND (reading < -90 OR reading > 90))
   OR (measurement = 'lon' AND (reading < -180 OR reading > 180)))
"""
)

SENSOR_SILENCE_DETECTION_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
times AS (SELECT DISTINCT sensor_id, event_time FROM typed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL),
pairs AS (SELECT sensor_id, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS silent_from,
                 event_time AS silent_until FROM times)
SELECT sensor_id, silent_from, silent_until,
       CAST((epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS BIGINT) AS silent_seconds
FROM pairs WHERE epoch_us(silent_until) - epoch_us(silent_from) > 3600000000
"""
)

SENSOR_SESSIONS_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
rows_ AS (SELECT * FROM typed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS opens
  FROM rows_ WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY sensor_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT sensor_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS readings,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS mean_temperature
FROM numbered GROUP BY sensor_id, session
"""
)

SENSOR_KEY_PAYLOAD_MISMATCH_SQL = (
    "WITH "
    + SILVER_CTE
    + """,
objects AS (
  SELECT "partition", "offset", try(decode(key)) AS key_text, sensor_id FROM fields WHERE j IS NOT NULL)
SELECT "partition", "offset", key_text, sensor_id,
       CASE WHEN key_text IS NULL THEN 'no_key' WHEN sensor_id IS NULL THEN 'no_sensor_id' ELSE 'different' END AS reason
FROM objects
WHERE NOT (key_text IS NOT NULL AND sensor_id IS NOT NULL AND key_text = sensor_id)
"""
)

SENSOR_GEO_GRID_SQL = (
    "WITH "
    + SILVER_CTE
    + """
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon, count(*) AS readings,
       count(DISTINCT sensor_id) AS sensors,
       avg(temperature) FILTER (WHERE temperature BETWEEN 10 AND 40) AS mean_temperature
FROM silver WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY 1, 2
"""
)

_LOCATION = "strip_accents(lower(trim(location)))"

SENSOR_DAILY_LOCATION_STATS_SQL = (
    "WITH "
    + TYPED_CTE
    + f"""
SELECT CAST(event_time AS DATE) AS day, {_LOCATION} AS location, count(*) AS messages,
       count(DISTINCT sensor_id) AS sensors,
       avg(temperature) FILTER (WHERE temperature BETWEEN 10 AND 40) AS mean_temperature,
       avg(humidity) FILTER (WHERE humidity BETWEEN 20 AND 95) AS mean_humidity
FROM typed WHERE event_time IS NOT NULL GROUP BY 1, 2
"""
)

SENSOR_TEMPERATURE_HISTOGRAM_SQL = (
    "WITH "
    + TYPED_CTE
    + f"""
SELECT {_LOCATION} AS location, least(10 + 2 * floor((temperature - 10) / 2), 38) AS bucket_low, count(*) AS readings
FROM typed WHERE temperature BETWEEN 10 AND 40 GROUP BY 1, 2
"""
)

SENSOR_LOCATION_CONFLICTS_SQL = (
    "WITH "
    + TYPED_CTE
    + f""",
per_sensor AS (
  SELECT sensor_id,
         count(DISTINCT {_LOCATION}) FILTER (WHERE {_LOCATION} <> 'unknown') AS locations,
         max(lat) FILTER (WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
           - min(lat) FILTER (WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) AS lat_span,
         max(lon) FILTER (WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
           - min(lon) FILTER (WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) AS lon_span
  FROM typed WHERE sensor_id IS NOT NULL GROUP BY sensor_id)
SELECT * FROM per_sensor WHERE locations >= 2 OR lat_span > 1 OR lon_span > 1
"""
)

# Readings counted once per exact envelope, as the ordered and model jobs use them.
_DISTINCT_TYPED = TYPED_CTE.replace(
    "SELECT *, try(decode(value)) AS txt FROM sensor_messages",
    "SELECT *, try(decode(value)) AS txt FROM (SELECT DISTINCT * FROM sensor_messages)",
)

SENSOR_ZSCORE_ANOMALIES_SQL = (
    "WITH "
    + _DISTINCT_TYPED
    + """,
rows_ AS (SELECT * FROM typed WHERE sensor_id IS NOT NULL AND temperature IS NOT NULL
          AND NOT isnan(temperature) AND NOT isinf(temperature)),
stats AS (SELECT sensor_id, avg(temperature) AS sensor_mean, stddev_pop(temperature) AS sensor_stddev
          FROM rows_ GROUP BY sensor_id)
SELECT r.sensor_id, r.event_time, r."partition", r."offset", r.temperature, s.sensor_mean, s.sensor_stddev,
       (r.temperature - s.sensor_mean) / s.sensor_stddev AS z
FROM rows_ r JOIN stats s ON r.sensor_id = s.sensor_id
WHERE s.sensor_stddev > 0 AND abs(r.temperature - s.sensor_mean) > 3 * s.sensor_stddev
"""
)

SENSOR_ROLLING_AVERAGE_SQL = (
    "WITH "
    + _DISTINCT_TYPED
    + """,
rows_ AS (SELECT * FROM typed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL
          AND NOT isnan(temperature) AND NOT isinf(temperature))
SELECT sensor_id, event_time, "partition", "offset", temperature,
       avg(temperature) OVER w AS rolling_temperature, CAST(count(*) OVER w AS INTEGER) AS window_rows
FROM rows_
WINDOW w AS (PARTITION BY sensor_id ORDER BY event_time, "timestamp", "partition", "offset"
             ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""
)

SENSOR_HUMIDITY_REGRESSION_SQL = (
    "WITH "
    + _DISTINCT_TYPED
    + f""",
rows_ AS (SELECT {_LOCATION} AS location, temperature, humidity FROM typed
          WHERE temperature BETWEEN 10 AND 40 AND humidity BETWEEN 20 AND 95),
fit AS (SELECT location, count(*) AS rows, var_pop(temperature) AS var_t, var_pop(humidity) AS var_h,
               covar_pop(temperature, humidity) AS cov,
               regr_slope(humidity, temperature) AS slope, regr_intercept(humidity, temperature) AS intercept
        FROM rows_ GROUP BY location)
SELECT location, rows, slope, intercept,
       CASE WHEN var_h > 0 THEN cov * cov / (var_t * var_h) END AS r2
FROM fit WHERE rows >= 30 AND var_t > 0
"""
)

SENSOR_MESSAGES_SQL = "SELECT * FROM sensor_messages"

_BAD_NUMBER = """(json_type(j, '$.{f}') IN ('BOOLEAN', 'OBJECT', 'ARRAY')
                  OR (json_type(j, '$.{f}') = 'VARCHAR' AND j->>'$.{f}' <> '__nan__'))"""

_QUALITY_CTE = (
    TYPED_CTE.replace(
        """silver AS (
  SELECT key, topic, "partition", "offset", "timestamp", timestampType,
         sensor_id, device_id, location, ts, temperature, humidity, lat, lon
  FROM fields)""",
        """silver AS (
  SELECT key, topic, "partition", "offset", "timestamp", timestampType,
         sensor_id, device_id, location, ts, temperature, humidity, lat, lon, value,
         (txt IS NULL OR txt = '' OR j IS NULL OR """
        + " OR ".join(_BAD_NUMBER.replace("{f}", m) for m in ("temperature", "humidity", "lat", "lon"))
        + """) AS bad_payload
  FROM fields)""",
    )
    + """,
checked AS (
  SELECT key, topic, "partition", "offset", "timestamp", timestampType, sensor_id, device_id, location, ts,
         temperature, humidity, lat, lon, value, event_time,
         list_filter([
           CASE WHEN bad_payload THEN 'payload' END,
           CASE WHEN sensor_id IS NULL THEN 'sensor_id' END,
           CASE WHEN event_time IS NULL THEN 'ts' END,
           CASE WHEN temperature IS NULL OR isnan(temperature) THEN 'temperature' END,
           CASE WHEN humidity IS NULL OR isnan(humidity) OR humidity < 0 OR humidity > 100 THEN 'humidity' END,
           CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) OR lat < -90 OR lat > 90
                     OR lon < -180 OR lon > 180 THEN 'coordinates' END], lambda x: x IS NOT NULL) AS reasons
  FROM timed)"""
)

SENSORS_QUALITY_SILVER_SQL = (
    "WITH "
    + _QUALITY_CTE
    + """
SELECT key, topic, "partition", "offset", "timestamp", timestampType, sensor_id, device_id, location, ts,
       temperature, humidity, lat, lon, value, reasons
FROM checked
"""
)

SENSOR_DAILY_QUALITY_SQL = (
    "WITH "
    + _QUALITY_CTE
    + """,
kept AS (""" + SENSOR_REDELIVERY_DEDUP_SQL + """),
kept_per_day AS (SELECT CAST("timestamp" AS DATE) AS day, count(*) AS kept FROM kept GROUP BY 1)
SELECT CAST(c."timestamp" AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE list_contains(reasons, 'payload')) AS unparsable,
       count(*) FILTER (WHERE len(reasons) > 0) AS rejected,
       count(*) - any_value(k.kept) AS duplicates,
       count(*) FILTER (WHERE epoch_us(CAST(c."timestamp" AS TIMESTAMP)) - epoch_us(event_time) > 600000000) AS late
FROM checked c LEFT JOIN kept_per_day k ON CAST(c."timestamp" AS DATE) = k.day
GROUP BY 1
"""
)

SENSOR_SILVER_DAILY_EXPORT_SQL = (
    "WITH " + TYPED_CTE + "\nSELECT *, CAST(event_time AS DATE) AS day FROM typed"
)

SENSOR_STREAM_DEDUP_SQL = "SELECT DISTINCT topic, key, value FROM sensor_messages WHERE value IS NOT NULL"

SENSOR_LATEST_STATE_UPSERT_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT sensor_id, event_time, "timestamp", "partition", "offset", location, temperature, humidity, lat, lon
FROM typed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_time DESC, "timestamp" DESC, "partition" DESC,
                                                          "offset" DESC) = 1
"""
)

SENSOR_EWMA_SQL = (
    "WITH RECURSIVE "
    + _DISTINCT_TYPED
    + """,
rows_ AS (
  SELECT sensor_id, event_time, "partition", "offset", temperature,
         row_number() OVER (PARTITION BY sensor_id ORDER BY event_time, "timestamp", "partition", "offset") AS rn
  FROM typed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature IS NOT NULL
               AND NOT isnan(temperature) AND NOT isinf(temperature)),
smoothed AS (
  SELECT sensor_id, event_time, "partition", "offset", temperature, rn, temperature AS ewma FROM rows_ WHERE rn = 1
  UNION ALL
  SELECT r.sensor_id, r.event_time, r."partition", r."offset", r.temperature, r.rn, 0.2 * r.temperature + 0.8 * s.ewma
  FROM smoothed s JOIN rows_ r ON r.sensor_id = s.sensor_id AND r.rn = s.rn + 1)
SELECT sensor_id, event_time, "partition", "offset", temperature, ewma FROM smoothed
"""
)

# Hourly means with the trend up to each, numbered from a sensor's latest hour.
HOURLY_TRENDS_CTE = (
    TYPED_CTE
    + """,
hourly AS (
  SELECT sensor_id, date_trunc('hour', event_time) AS hour_start, avg(temperature) AS temperature,
         epoch(date_trunc('hour', event_time)) / 3600 AS h
  FROM typed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature BETWEEN 10 AND 40
  GROUP BY ALL),
lines AS (
  SELECT a.sensor_id, a.hour_start, count(*) AS hours_used,
         regr_slope(b.temperature, b.h - a.h) AS slope_per_hour,
         coalesce(regr_intercept(b.temperature, b.h - a.h) + regr_slope(b.temperature, b.h - a.h), avg(b.temperature)) AS line
  FROM hourly a JOIN hourly b ON a.sensor_id = b.sensor_id AND b.h BETWEEN a.h - 23 AND a.h
  GROUP BY a.sensor_id, a.hour_start),
trends AS (
  SELECT *, lead(temperature) OVER (PARTITION BY sensor_id ORDER BY hour_start) AS next_temperature,
         row_number() OVER (PARTITION BY sensor_id ORDER BY hour_start DESC) AS place,
         count(*) OVER (PARTITION BY sensor_id) AS hours
  FROM hourly JOIN lines USING (sensor_id, hour_start))"""
)

SENSOR_TEMPERATURE_FORECAST_SQL = (
    "WITH "
    + HOURLY_TRENDS_CTE
    + """,
fit AS (
  SELECT coalesce(sum((line - temperature) * (next_temperature - temperature)) / nullif(sum((line - temperature) ** 2), 0), 1) AS weight
  FROM trends WHERE next_temperature IS NOT NULL)
SELECT sensor_id, hour_start AS last_hour, hour_start + INTERVAL 1 HOUR AS forecast_hour,
       temperature + weight * (line - temperature) AS forecast_temperature, hours_used, slope_per_hour
FROM trends, fit WHERE place = 1
"""
)

SENSOR_FORECAST_BACKTEST_SQL = (
    "WITH "
    + HOURLY_TRENDS_CTE
    + """,
fit AS (
  SELECT coalesce(sum((line - temperature) * (next_temperature - temperature)) / nullif(sum((line - temperature) ** 2), 0), 1) AS weight
  FROM trends WHERE next_temperature IS NOT NULL AND place - 1 > hours // 5)
SELECT sensor_id, count(*) AS test_hours, avg(abs(temperature + weight * (line - temperature) - next_temperature)) AS mean_abs_error,
       avg(abs(temperature - next_temperature)) AS naive_abs_error
FROM trends, fit WHERE hours >= 5 AND place > 1 AND place - 1 <= hours // 5
GROUP BY sensor_id
"""
)

SENSOR_PAYLOAD_FIELD_REPORT_SQL = r"""
WITH decoded AS (SELECT try(decode(value)) AS txt FROM sensor_messages),
masked AS (SELECT regexp_replace(txt, '(:\s*-?)NaN(\s*[,}])', '\1"__nan__"\2', 'g') AS mtxt FROM decoded),
objects AS (SELECT CAST(mtxt AS JSON) AS j FROM masked
            WHERE mtxt IS NOT NULL AND json_valid(mtxt) AND json_type(CAST(mtxt AS JSON)) = 'OBJECT'),
members AS (
  SELECT e.key AS member,
         CASE WHEN e.type = 'VARCHAR' AND e.value->>'$' = '__nan__' THEN 'number'
              WHEN e.type = 'VARCHAR' THEN 'string'
              WHEN e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number'
              WHEN e.type = 'BOOLEAN' THEN 'boolean'
              WHEN e.type = 'NULL' THEN 'null'
              WHEN e.type = 'OBJECT' THEN 'object'
              WHEN e.type = 'ARRAY' THEN 'array' END AS json_type
  FROM objects, json_each(objects.j) AS e)
SELECT member, json_type, count(*) AS messages,
       member IN ('sensor_id', 'device_id', 'location', 'ts', 'temperature', 'humidity', 'lat', 'lon') AS declared
FROM members GROUP BY member, json_type
"""

SENSOR_WINDOWED_STATS_SQL = (
    "WITH "
    + TYPED_CTE
    + """
SELECT sensor_id, time_bucket(INTERVAL 10 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, event_time) + INTERVAL 10 MINUTE AS window_end,
       count(*) AS readings,
       avg(temperature) FILTER (WHERE NOT isnan(temperature)) AS mean_temperature,
       avg(humidity) FILTER (WHERE NOT isnan(humidity)) AS mean_humidity
FROM typed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2
"""
)

SENSOR_DEVICE_HEALTH_SQL = (
    "WITH "
    + SILVER_CTE
    + """,
device AS (
  SELECT coalesce(sensor_id, try(decode(key))) AS sensor_id, "timestamp", "partition", "offset",
         CASE WHEN json_type(j, '$.battery') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
              THEN CAST(j->>'$.battery' AS DOUBLE) END AS battery,
         CASE json_type(j, '$.fw') WHEN 'VARCHAR' THEN j->>'$.fw' WHEN 'NULL' THEN NULL
              ELSE CAST(json_extract(j, '$.fw') AS VARCHAR) END AS fw
  FROM fields)
SELECT sensor_id, count(*) AS messages, count(battery) AS battery_reports, min(battery) AS min_battery,
       arg_max(battery, struct_pack(t := "timestamp", p := "partition", o := "offset")) FILTER (WHERE battery IS NOT NULL)
         AS latest_battery,
       count(DISTINCT fw) AS firmware_versions,
       arg_max(fw, struct_pack(t := "timestamp", p := "partition", o := "offset")) FILTER (WHERE fw IS NOT NULL) AS latest_fw
FROM device WHERE sensor_id IS NOT NULL GROUP BY sensor_id
"""
)

SENSOR_HOURLY_SERIES_SQL = (
    "WITH "
    + TYPED_CTE
    + """,
hourly AS (
  SELECT sensor_id, date_trunc('hour', event_time) AS hour_start, count(*) AS readings, avg(temperature) AS temperature
  FROM typed WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND temperature BETWEEN 10 AND 40
  GROUP BY 1, 2),
pairs AS (
  SELECT *, lead(hour_start) OVER w AS next_hour, lead(temperature) OVER w AS next_temperature,
         CAST((epoch(lead(hour_start) OVER w) - epoch(hour_start)) / 3600 AS INTEGER) AS hours
  FROM hourly WINDOW w AS (PARTITION BY sensor_id ORDER BY hour_start))
SELECT sensor_id, hour_start, readings, temperature FROM hourly
UNION ALL
SELECT sensor_id, hour_start + to_hours(CAST(step AS INTEGER)), 0,
       temperature + (next_temperature - temperature) * step / hours
FROM pairs, unnest(range(1, hours)) AS s(step) WHERE hours BETWEEN 2 AND 24
"""
)
