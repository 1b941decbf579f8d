"""Reference SQL (DuckDB dialect) for the batch ride jobs.

Each constant states, independently of the Spark code, what one job returns
when run over the input tables registered as views under their own names.
The test suite runs these statements in DuckDB and compares the rows with
the Spark jobs.
"""

# Silver typing of bronze rides, shared by the statements below.
_SILVER = r"""
silver AS (
  SELECT
    CASE WHEN regexp_full_match(DATA_INICIO, '\d{2}-\d{2}-\d{4} \d{1,2}:\d{2}')
         THEN strftime(try_strptime(DATA_INICIO, '%m-%d-%Y %H:%M'), '%Y-%m-%d') END AS DATA_INICIO,
    CASE WHEN regexp_full_match(DATA_FIM, '\d{2}-\d{2}-\d{4} \d{1,2}:\d{2}')
         THEN strftime(try_strptime(DATA_FIM, '%m-%d-%Y %H:%M'), '%Y-%m-%d') END AS DATA_FIM,
    CASE WHEN regexp_full_match(trim(DISTANCIA), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
         THEN TRY_CAST(trim(DISTANCIA) AS DOUBLE) END AS DISTANCIA,
    CATEGORIA, LOCAL_INICIO, LOCAL_FIM, PROPOSITO
  FROM {source})
"""

_TIMED = r"""
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(DATA_INICIO, '\d{2}-\d{2}-\d{4} \d{1,2}:\d{2}')
         THEN try_strptime(DATA_INICIO, '%m-%d-%Y %H:%M') END AS t_start,
    CASE WHEN regexp_full_match(DATA_FIM, '\d{2}-\d{2}-\d{4} \d{1,2}:\d{2}')
         THEN try_strptime(DATA_FIM, '%m-%d-%Y %H:%M') END AS t_end
  FROM ride_bronze)
"""

_CATEGORY = """CASE WHEN nullif(strip_accents(lower(trim(CATEGORIA))), '') IS NULL THEN 'none'
     WHEN strip_accents(lower(trim(CATEGORIA))) IN ('negocio', 'pessoal') THEN strip_accents(lower(trim(CATEGORIA)))
     ELSE 'other' END"""

_PLACE = "lower(regexp_replace(trim({c}), ' +', ' ', 'g'))"

# Exact mean rounded half-up (away from zero) to two decimals, computed in
# integers scaled by 10^10 so no binary rounding can move a tie.
_GOLD = r"""
scaled AS (
  SELECT DATA_INICIO AS DT_REFE, DISTANCIA,
         CAST(round(CAST(DISTANCIA AS DECIMAL(38, 10)) * 10000000000) AS HUGEINT) AS units,
         nullif(strip_accents(lower(trim(CATEGORIA))), '') AS category,
         nullif(strip_accents(lower(trim(PROPOSITO))), '') AS purpose
  FROM silver)
SELECT DT_REFE,
       count(*) AS QT_CORR,
       count(*) FILTER (WHERE category = 'negocio') AS QT_CORR_NEG,
       count(*) FILTER (WHERE category = 'pessoal') AS QT_CORR_PESS,
       max(DISTANCIA) AS VL_MAX_DIST,
       min(DISTANCIA) AS VL_MIN_DIST,
       CAST(sign(sum(units)) * ((abs(sum(units)) * 200 + count(units) * 10000000000)
            // nullif(2 * count(units) * 10000000000, 0)) AS DOUBLE) / 100 AS VL_AVG_DIST,
       count(*) FILTER (WHERE purpose = 'reuniao') AS QT_CORR_REUNI,
       count(*) FILTER (WHERE purpose <> 'reuniao') AS QT_CORR_NAO_REUNI
FROM scaled GROUP BY DT_REFE
"""

RIDES_SILVER_SQL = "WITH " + _SILVER.replace("{source}", "ride_bronze") + " SELECT * FROM silver"

RIDES_DAILY_SUMMARY_SQL = "WITH " + _SILVER.replace("{source}", "ride_bronze") + "," + _GOLD

RIDES_DEDUP_DAILY_SUMMARY_SQL = (
    "WITH distinct_bronze AS (SELECT DISTINCT DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO,"
    " LOCAL_FIM, DISTANCIA, PROPOSITO FROM ride_bronze),"
    + _SILVER.replace("{source}", "distinct_bronze")
    + ","
    + _GOLD
)

RIDE_LABEL_VOCABULARY_SQL = """
WITH labels AS (
  SELECT 'CATEGORIA' AS label_column, CATEGORIA AS raw_value FROM ride_bronze
  UNION ALL
  SELECT 'PROPOSITO', PROPOSITO FROM ride_bronze)
SELECT label_column, raw_value, nullif(strip_accents(lower(trim(raw_value))), '') AS normalized,
       count(*) AS rides
FROM labels GROUP BY label_column, raw_value
"""

RIDES_ROUTE_SUMMARY_SQL = (
    "WITH "
    + _SILVER.replace("{source}", "ride_bronze")
    + f"""
SELECT {_PLACE.format(c="LOCAL_INICIO")} AS start_place, {_PLACE.format(c="LOCAL_FIM")} AS end_place,
       count(*) AS rides, count(DISTANCIA) AS rides_with_distance, sum(DISTANCIA) AS total_distance,
       sum(DISTANCIA) / nullif(count(DISTANCIA), 0) AS mean_distance
FROM silver GROUP BY 1, 2
"""
)

RIDES_TOP_ROUTES_SQL = f"""
WITH routes AS (
  SELECT {_PLACE.format(c="LOCAL_INICIO")} AS start_place, {_PLACE.format(c="LOCAL_FIM")} AS end_place,
         count(*) AS rides
  FROM ride_bronze WHERE LOCAL_INICIO IS NOT NULL AND LOCAL_FIM IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY rides DESC, start_place, end_place) AS INTEGER) AS rank,
       start_place, end_place, rides
FROM routes QUALIFY rank <= 10
"""

RIDES_DURATION_DAILY_SQL = (
    "WITH "
    + _TIMED
    + """
SELECT strftime(t_start, '%Y-%m-%d') AS DT_REFE, count(*) AS rides,
       count(*) FILTER (WHERE t_end >= t_start) AS timed_rides,
       min(CASE WHEN t_end >= t_start THEN date_diff('minute', t_start, t_end) END) AS min_minutes,
       max(CASE WHEN t_end >= t_start THEN date_diff('minute', t_start, t_end) END) AS max_minutes,
       avg(CASE WHEN t_end >= t_start THEN date_diff('minute', t_start, t_end) END) AS mean_minutes
FROM timed WHERE t_start IS NOT NULL GROUP BY 1
"""
)

RIDES_OVERNIGHT_SQL = (
    "WITH "
    + _TIMED
    + """
SELECT t_start AS start_time, t_end AS end_time, date_diff('minute', t_start, t_end) AS minutes,
       CATEGORIA, LOCAL_INICIO, LOCAL_FIM, source_file
FROM timed WHERE CAST(t_end AS DATE) > CAST(t_start AS DATE)
"""
)

RIDES_WEEKDAY_CATEGORY_SQL = (
    "WITH "
    + _SILVER.replace("{source}", "ride_bronze")
    + f"""
SELECT CAST(isodow(CAST(DATA_INICIO AS DATE)) AS INTEGER) AS weekday, {_CATEGORY} AS category,
       count(*) AS rides, count(DISTANCIA) AS distance_rides, avg(DISTANCIA) AS mean_distance
FROM silver WHERE DATA_INICIO IS NOT NULL GROUP BY 1, 2
"""
)

RIDES_MONTHLY_ROLLUP_SQL = (
    "WITH "
    + _SILVER.replace("{source}", "ride_bronze")
    + """
SELECT CASE grouping(substr(DATA_INICIO, 1, 7), DATA_INICIO) WHEN 0 THEN 'day' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       substr(DATA_INICIO, 1, 7) AS month, DATA_INICIO AS day, count(*) AS rides, sum(DISTANCIA) AS total_distance
FROM silver WHERE DATA_INICIO IS NOT NULL
GROUP BY ROLLUP (substr(DATA_INICIO, 1, 7), DATA_INICIO)
"""
)

RIDES_DUPLICATE_REPORT_SQL = """
SELECT DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, DISTANCIA, PROPOSITO,
       count(*) AS copies, count(DISTINCT source_file) AS files, min(source_file) AS first_file
FROM ride_bronze
GROUP BY DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, DISTANCIA, PROPOSITO
HAVING count(*) >= 2
"""

RIDES_START_PLACE_DAILY_SQL = (
    "WITH "
    + _SILVER.replace("{source}", "ride_bronze")
    + f"""
SELECT {_PLACE.format(c="LOCAL_INICIO")} AS start_place, DATA_INICIO AS DT_REFE, count(*) AS rides,
       count(*) FILTER (WHERE strip_accents(lower(trim(CATEGORIA))) = 'negocio') AS business_rides
FROM silver GROUP BY 1, 2
"""
)

RIDES_RUNNING_TOTALS_SQL = (
    "WITH "
    + _SILVER.replace("{source}", "ride_bronze")
    + """,
daily AS (
  SELECT DATA_INICIO AS DT_REFE, count(*) AS rides, coalesce(sum(DISTANCIA), 0) AS distance
  FROM silver WHERE DATA_INICIO IS NOT NULL GROUP BY 1)
SELECT DT_REFE, rides, distance,
       sum(rides) OVER (ORDER BY DT_REFE) AS cumulative_rides,
       sum(distance) OVER (ORDER BY DT_REFE) AS cumulative_distance
FROM daily
"""
)

RIDES_LONGEST_PER_DAY_SQL = (
    "WITH "
    + _SILVER.replace("{source}", "ride_bronze")
    + """,
rides AS (SELECT * FROM silver WHERE DATA_INICIO IS NOT NULL AND DISTANCIA IS NOT NULL AND NOT isnan(DISTANCIA))
SELECT DATA_INICIO AS DT_REFE, DISTANCIA, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, PROPOSITO
FROM rides
QUALIFY DISTANCIA = max(DISTANCIA) OVER (PARTITION BY DATA_INICIO)
"""
)

RIDES_HOURLY_PROFILE_SQL = (
    "WITH "
    + _TIMED
    + f"""
SELECT CAST(hour(t_start) AS INTEGER) AS hour, {_CATEGORY} AS category, count(*) AS rides
FROM timed WHERE t_start IS NOT NULL GROUP BY 1, 2
"""
)

RIDES_DISTANCE_OUTLIERS_SQL = (
    "WITH "
    + _SILVER.replace("{source}", "ride_bronze")
    + f""",
rides AS (SELECT *, {_CATEGORY} AS category FROM silver
          WHERE DISTANCIA IS NOT NULL AND NOT isnan(DISTANCIA) AND NOT isinf(DISTANCIA)),
stats AS (SELECT category, avg(DISTANCIA) AS category_mean, stddev_pop(DISTANCIA) AS category_stddev
          FROM rides GROUP BY category)
SELECT r.category, r.DATA_INICIO AS DT_REFE, r.DISTANCIA, r.LOCAL_INICIO, r.LOCAL_FIM,
       s.category_mean, s.category_stddev
FROM rides r JOIN stats s USING (category)
WHERE s.category_stddev > 0 AND abs(r.DISTANCIA - s.category_mean) > 3 * s.category_stddev
"""
)

RIDES_PURPOSE_SHARE_SQL = (
    "WITH "
    + _SILVER.replace("{source}", "ride_bronze")
    + f""",
classed AS (
  SELECT {_CATEGORY} AS category,
         CASE WHEN nullif(strip_accents(lower(trim(PROPOSITO))), '') IS NULL THEN 'none'
              WHEN strip_accents(lower(trim(PROPOSITO))) = 'reuniao' THEN 'meeting' ELSE 'other' END AS purpose_class
  FROM silver),
counts AS (SELECT category, purpose_class, count(*) AS rides FROM classed GROUP BY 1, 2)
SELECT category, purpose_class, rides, rides / sum(rides) OVER (PARTITION BY category) AS share FROM counts
"""
)

RIDE_FILE_HEADER_CHECK_SQL = """
WITH per_file AS (
  SELECT file_name,
         max(CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\ufeff', '') END) AS header,
         count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> '') AS data_lines
  FROM ride_landing_lines GROUP BY file_name)
SELECT file_name,
       CASE WHEN header = 'DATA_INICIO;DATA_FIM;CATEGORIA;LOCAL_INICIO;LOCAL_FIM;DISTANCIA;PROPOSITO' THEN 'ok'
            WHEN list_sort(string_split(header, ';')) =
                 ['CATEGORIA', 'DATA_FIM', 'DATA_INICIO', 'DISTANCIA', 'LOCAL_FIM', 'LOCAL_INICIO', 'PROPOSITO']
            THEN 'reordered' ELSE 'invalid' END AS header_status,
       data_lines
FROM per_file
"""

RIDES_SILVER_VALIDATED_SQL = (
    "WITH "
    + _TIMED
    + r""",
checked AS (
  SELECT *, CASE WHEN regexp_full_match(trim(DISTANCIA), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                 THEN TRY_CAST(trim(DISTANCIA) AS DOUBLE) END AS dist
  FROM timed)
SELECT strftime(t_start, '%Y-%m-%d') AS DATA_INICIO, strftime(t_end, '%Y-%m-%d') AS DATA_FIM, dist AS DISTANCIA,
       CATEGORIA, LOCAL_INICIO, LOCAL_FIM, PROPOSITO,
       list_filter([CASE WHEN t_start IS NULL THEN 'start_time' END,
                    CASE WHEN t_end IS NULL THEN 'end_time' END,
                    CASE WHEN t_end < t_start THEN 'end_before_start' END,
                    CASE WHEN dist IS NULL OR isnan(dist) OR isinf(dist) OR dist < 0 THEN 'distance' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM checked
"""
)

RIDES_PLACE_COMPONENTS_SQL = f"""
WITH routes AS (
  SELECT {_PLACE.format(c="LOCAL_INICIO")} AS a, {_PLACE.format(c="LOCAL_FIM")} AS b FROM ride_bronze),
nodes AS (SELECT a AS n FROM routes WHERE a IS NOT NULL UNION SELECT b FROM routes WHERE b IS NOT NULL),
links AS (SELECT a, b FROM routes WHERE a IS NOT NULL AND b IS NOT NULL
          UNION SELECT b, a FROM routes WHERE a IS NOT NULL AND b IS NOT NULL),
reach AS (SELECT n AS a, n AS b FROM nodes),
closure AS (
  WITH RECURSIVE walk(a, b) AS (
    SELECT a, b FROM reach
    UNION
    SELECT w.a, l.b FROM walk w JOIN links l ON w.b = l.a)
  SELECT * FROM walk)
SELECT a AS place, min(b) AS component, count(DISTINCT b) AS component_size FROM closure GROUP BY a
"""

# Records of landed files: line 1 and empty lines skipped, a trailing carriage
# return removed, fields split at ';' outside double quotes, enclosing quotes
# removed, empty fields NULL, bound by position.
_FIELD = "nullif(regexp_replace(f[{i}], '^\"(.*)\"$', '\\1'), '')"
_RECORDS = (
    r"""
landed AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text, arrived_at FROM ride_landing_lines),
split AS (
  SELECT file_name AS source_file, arrived_at, regexp_extract_all(text || ';', '((?:"[^"]*"|[^;"])*);', 1) AS f
  FROM landed WHERE line_no > 1 AND text <> ''),
records AS (
  SELECT """
    + ",\n         ".join(
        f"{_FIELD.replace('{i}', str(i + 1))} AS {c}"
        for i, c in enumerate(
            ["DATA_INICIO", "DATA_FIM", "CATEGORIA", "LOCAL_INICIO", "LOCAL_FIM", "DISTANCIA", "PROPOSITO"]
        )
    )
    + """,
         source_file, arrived_at, len(f) AS field_count
  FROM split)"""
)

_RIDE_COLUMN_LIST = "DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, DISTANCIA, PROPOSITO"

RIDES_LANDED_RECORDS_SQL = "WITH " + _RECORDS + f"\nSELECT {_RIDE_COLUMN_LIST}, source_file FROM records"

RIDES_GOLD_AFTER_LANDING_SQL = (
    "WITH "
    + _RECORDS
    + f""",
all_bronze AS (
  SELECT {_RIDE_COLUMN_LIST} FROM ride_bronze
  UNION ALL
  SELECT {_RIDE_COLUMN_LIST} FROM records),"""
    + _SILVER.replace("{source}", "all_bronze")
    + ","
    + _GOLD
)

_START_DAY = r"""CASE WHEN regexp_full_match(r.DATA_INICIO, '\d{2}-\d{2}-\d{4} \d{1,2}:\d{2}')
     THEN strftime(try_strptime(r.DATA_INICIO, '%m-%d-%Y %H:%M'), '%Y-%m-%d') END"""

# Gold rows of the days that landed rides touch, the NULL day included.
RIDES_GOLD_UPSERT_DAYS_SQL = (
    "SELECT * FROM ("
    + RIDES_GOLD_AFTER_LANDING_SQL
    + ") g WHERE EXISTS (WITH "
    + _RECORDS
    + " SELECT 1 FROM records r WHERE "
    + _START_DAY
    + " IS NOT DISTINCT FROM g.DT_REFE)"
)

RIDE_FILE_AUDIT_SQL = (
    "WITH "
    + _RECORDS
    + r""",
lines AS (
  SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS lines,
         count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\r$', '') = '') AS blank_lines
  FROM ride_landing_lines GROUP BY file_name),
recs AS (
  SELECT source_file AS file_name, count(*) AS records,
         count(*) FILTER (WHERE field_count <> 7) AS bad_field_count,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(DATA_INICIO, '\d{2}-\d{2}-\d{4} \d{1,2}:\d{2}')
                                     AND try_strptime(DATA_INICIO, '%m-%d-%Y %H:%M') IS NOT NULL, false)) AS bad_start,
         count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trim(DISTANCIA), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                                     AND TRY_CAST(trim(DISTANCIA) AS DOUBLE) IS NOT NULL, false)) AS bad_distance
  FROM records GROUP BY source_file)
SELECT l.file_name, l.arrived_at, l.lines, coalesce(r.records, 0) AS records, l.blank_lines,
       coalesce(r.bad_field_count, 0) AS bad_field_count, coalesce(r.bad_start, 0) AS bad_start,
       coalesce(r.bad_distance, 0) AS bad_distance
FROM lines l LEFT JOIN recs r ON l.file_name = r.file_name
"""
)

RIDES_LATE_FILES_SQL = (
    "WITH "
    + _RECORDS
    + r""",
starts AS (
  SELECT source_file AS file_name, arrived_at,
         CASE WHEN regexp_full_match(DATA_INICIO, '\d{2}-\d{2}-\d{4} \d{1,2}:\d{2}')
              THEN try_strptime(DATA_INICIO, '%m-%d-%Y %H:%M') END AS t
  FROM records),
per_file AS (
  SELECT file_name, max(arrived_at) AS arrived_at, max(t) AS last_start,
         count(DISTINCT CAST(t AS DATE)) AS days, strftime(min(t), '%Y-%m-%d') AS earliest_day
  FROM starts WHERE t IS NOT NULL GROUP BY file_name)
SELECT file_name, arrived_at, last_start,
       CAST(floor((epoch_us(CAST(arrived_at AS TIMESTAMP)) - epoch_us(last_start)) / 86400000000.0) AS BIGINT) AS lag_days,
       days, earliest_day
FROM per_file
WHERE floor((epoch_us(CAST(arrived_at AS TIMESTAMP)) - epoch_us(last_start)) / 86400000000.0) > 7
"""
)

STAGE_ROUTES_SQL = (
    "WITH validated AS ("
    + RIDES_SILVER_VALIDATED_SQL
    + """)
SELECT DATA_INICIO AS DT_REFE, lower(trim(LOCAL_INICIO)) AS start_place, lower(trim(LOCAL_FIM)) AS end_place, DISTANCIA
FROM validated WHERE len(failed_rules) = 0
"""
)

LAYER_DAY_COUNTS_SQL = (
    "WITH "
    + _SILVER.replace("{source}", "ride_bronze")
    + """,
r AS (SELECT DATA_INICIO AS day, count(*) AS ride_records FROM silver GROUP BY DATA_INICIO),
s AS (SELECT CAST(CAST("timestamp" AS DATE) AS VARCHAR) AS day, count(*) AS sensor_messages
      FROM sensor_messages GROUP BY 1)
SELECT coalesce(r.day, s.day) AS day, coalesce(ride_records, 0) AS ride_records,
       coalesce(sensor_messages, 0) AS sensor_messages
FROM r FULL OUTER JOIN s ON r.day = s.day
"""
)

RIDES_BRONZE_FILE_SUMMARY_SQL = (
    "WITH "
    + _TIMED
    + f""",
per_ride AS (
  SELECT source_file, {_RIDE_COLUMN_LIST}, count(*) AS n, max(ingested_at) AS ingested,
         strftime(any_value(t_start), '%Y-%m-%d') AS day
  FROM timed GROUP BY ALL)
SELECT source_file, max(ingested) AS ingested_at, sum(n) AS rows, count(*) AS distinct_rides,
       sum(n) - count(*) AS repeated_rows, min(day) AS first_day, max(day) AS last_day,
       coalesce(sum(n) FILTER (WHERE day IS NULL), 0) AS unparsed_starts
FROM per_ride GROUP BY source_file
"""
)

# A file is swapped when most of its rows have their number in the purpose column.
RIDES_SWAPPED_COLUMNS_REPAIR_SQL = r"""
WITH marked AS (
  SELECT *, coalesce(regexp_full_match(trim(DISTANCIA), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false) AS d,
         coalesce(regexp_full_match(trim(PROPOSITO), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?'), false) AS p
  FROM ride_bronze),
files AS (
  SELECT source_file, count(*) FILTER (p AND NOT d) > count(*) FILTER (d AND NOT p) AS repaired
  FROM marked GROUP BY source_file)
SELECT DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, CASE WHEN repaired THEN PROPOSITO ELSE DISTANCIA END AS DISTANCIA,
       CASE WHEN repaired THEN DISTANCIA ELSE PROPOSITO END AS PROPOSITO, source_file, ingested_at, repaired
FROM marked JOIN files USING (source_file)
"""
