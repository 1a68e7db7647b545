"""DuckDB SQL reference implementations of the mart queries, used for comparison in tests."""

from flightloom.plans.flights.duckdb_sql import MERGED_FLIGHTS

DEPARTURES = """
departures AS (
    SELECT *, CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt
    FROM flights WHERE departure_time IS NOT NULL
)"""

_PRIMARY_AIRPORTS = """
primary_airports AS (
    SELECT * FROM airports WHERE iata_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY iata_code ORDER BY type IS NOT DISTINCT FROM 'closed', airport_id) = 1
)"""

_DAY_RUNS = """
day_runs AS (
    SELECT observation_dt, max(started_at) AS started_at
    FROM (SELECT DISTINCT observation_dt FROM departures) JOIN schedule_runs
      ON interval_start AT TIME ZONE 'UTC' <= observation_dt
     AND interval_end AT TIME ZONE 'UTC' >= observation_dt + 1
    WHERE job_name = 'status_mart' AND outcome = 'success'
    GROUP BY ALL
)"""


def build_mart_sql(relation: str, *extra_columns: str) -> str:
    """Build the mart SQL over a ``relation`` like ``departures``, appending ``extra_columns``."""
    extras = "".join(f", {column}" for column in extra_columns)
    return f"""
SELECT observation_dt, departure_airport, type, name, iso_region, status, cnt{extras}
FROM (SELECT observation_dt, departure_airport, status, count(*) AS cnt FROM {relation} GROUP BY ALL)
JOIN airports ON departure_airport IS NOT DISTINCT FROM iata_code
"""


INITIAL_LOAD_TIMESTAMP = "TIMESTAMP '2026-02-01 00:05:00' AS loaded_dttm"
BACKFILL_TIMESTAMP = "TIMESTAMP '2026-02-16 00:05:00' AS loaded_dttm"

STATUS_COUNTS = f"""
WITH {DEPARTURES}
SELECT observation_dt, departure_airport, status, count(*) AS cnt, {INITIAL_LOAD_TIMESTAMP}
FROM departures GROUP BY ALL
"""

STATUS_MART = (
    f"WITH {DEPARTURES} {build_mart_sql('departures', INITIAL_LOAD_TIMESTAMP)}"
)

PUBLISHED_MART = f"""
SELECT strftime(observation_dt, '%Y%m') AS month_key,
       strftime(observation_dt, '%Y%m%d') AS day_key, *
FROM ({STATUS_MART})
"""

FIRST_TEN_COUNTS = f"""
SELECT observation_dt,
       CAST(row_number() OVER (PARTITION BY observation_dt
            ORDER BY departure_airport NULLS LAST, status NULLS LAST) AS INT) AS row_no,
       departure_airport, status, cnt
FROM ({STATUS_COUNTS}) QUALIFY row_no <= 10
"""

LOCAL_DAY_COUNTS = f"""
WITH {DEPARTURES}, {_PRIMARY_AIRPORTS}, zoned AS (
    SELECT departures.*, coalesce(zones.name, 'UTC') AS zone_name
    FROM departures
    LEFT JOIN primary_airports ON departure_airport = iata_code
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = time_zone
)
SELECT CAST(departure_time AT TIME ZONE zone_name AS DATE) AS local_dt, departure_airport, status,
       zone_name, count(*) AS cnt,
       count(*) FILTER (CAST(departure_time AT TIME ZONE zone_name AS DATE) <> observation_dt)
           AS shifted_count
FROM zoned GROUP BY ALL
"""

DELIVERY_MANIFEST = f"""
SELECT ds,
       strftime(ds, 'users/ops_team/flight_status_mart/%Y%m/status_%Y%m%d.parquet') AS object_key,
       count(cnt) AS row_count, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS cnt_total
FROM (SELECT CAST(range AS DATE) AS ds
      FROM range(DATE '2025-11-01', DATE '2026-02-02', INTERVAL 1 DAY))
LEFT JOIN ({STATUS_MART}) ON observation_dt = ds
GROUP BY ALL
"""

MART_AS_PUBLISHED = f"""
WITH {DEPARTURES}, {_DAY_RUNS}, known AS (
    SELECT * FROM departures JOIN day_runs USING (observation_dt)
    WHERE recorded_at IS NULL OR recorded_at <= started_at
)
SELECT mart.*, started_at AT TIME ZONE 'UTC' AS loaded_dttm
FROM ({build_mart_sql("known")}) AS mart JOIN day_runs USING (observation_dt)
"""

BACKFILLED_MART = f"""
WITH {DEPARTURES}, {_DAY_RUNS}, outdated AS (
    SELECT DISTINCT observation_dt, if(started_at IS NULL, 'missing', 'stale') AS reason
    FROM departures LEFT JOIN day_runs USING (observation_dt)
    WHERE started_at IS NULL OR recorded_at > started_at
)
SELECT mart.*, reason
FROM ({build_mart_sql("departures", BACKFILL_TIMESTAMP)}) AS mart JOIN outdated USING (observation_dt)
"""

LATENESS_PROFILE = f"""
WITH {DEPARTURES}, counts AS (
    SELECT observation_dt,
           CAST(greatest(CAST(recorded_at AT TIME ZONE 'UTC' AS DATE) - observation_dt, 0) AS INT)
               AS days_late,
           count(*) AS row_count
    FROM departures WHERE recorded_at IS NOT NULL GROUP BY ALL
)
SELECT *,
       CAST(sum(row_count) OVER (PARTITION BY observation_dt ORDER BY days_late) AS BIGINT)
           AS known_count,
       known_count / sum(row_count) OVER (PARTITION BY observation_dt) AS known_share
FROM counts
"""

RESTATED_COUNTS = f"""
SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport, status,
       count(*) FILTER (is_old) AS old_cnt, count(*) FILTER (NOT is_old) AS new_cnt
FROM (SELECT departure_time, departure_airport, status, true AS is_old FROM flights
      UNION ALL
      SELECT departure_time, departure_airport, status, false FROM ({MERGED_FLIGHTS}))
WHERE departure_time IS NOT NULL
GROUP BY ALL HAVING old_cnt <> new_cnt
"""

JOIN_AUDIT = f"""
WITH {DEPARTURES}, matched AS (
    SELECT observation_dt, departure_airport,
           (SELECT count(*) FROM airports WHERE iata_code IS NOT DISTINCT FROM departure_airport)
               AS n
    FROM departures
)
SELECT observation_dt, count(*) AS flight_count, count(*) FILTER (n = 0) AS dropped_count,
       CAST(sum(if(n > 0 AND departure_airport IS NOT NULL, n - 1, 0)) AS BIGINT) AS code_surplus,
       CAST(sum(if(n > 0 AND departure_airport IS NULL, n - 1, 0)) AS BIGINT) AS null_surplus,
       CAST(sum(n) AS BIGINT) AS mart_count
FROM matched GROUP BY ALL
"""

_LOWER = "'abcdefghijklmnopqrstuvwxyz'"
_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"

CODE_AUDIT = f"""
WITH usage AS (
    SELECT code,
           (SELECT count(*) FROM flights WHERE departure_airport IS NOT DISTINCT FROM code)
               AS flight_rows,
           (SELECT count(*) FROM airports WHERE iata_code IS NOT DISTINCT FROM code) AS airport_rows
    FROM (SELECT departure_airport AS code FROM flights UNION SELECT iata_code FROM airports)
)
SELECT *,
       CASE WHEN code IS NULL THEN 'null_code' WHEN airport_rows = 0 THEN 'unknown'
            WHEN airport_rows > 1 THEN 'ambiguous' WHEN flight_rows = 0 THEN 'unused'
            ELSE 'ok' END AS verdict,
       (SELECT min(iata_code) FROM airports
        WHERE airport_rows = 0 AND iata_code <> ''
          AND iata_code = translate(trim(code, ' '), {_LOWER}, {_UPPER})) AS repaired_code
FROM usage
"""

LOSSLESS_MART = f"""
WITH {DEPARTURES}, counts AS (
    SELECT observation_dt,
           nullif(translate(trim(departure_airport, ' '), {_LOWER}, {_UPPER}), '') AS code,
           nullif(translate(trim(status, ' '), {_UPPER}, {_LOWER}), '') AS state, count(*) AS cnt
    FROM departures GROUP BY ALL
), directory AS (
    SELECT *, nullif(translate(trim(iata_code, ' '), {_LOWER}, {_UPPER}), '') AS code FROM airports
    QUALIFY row_number() OVER (
        PARTITION BY code ORDER BY type IS NOT DISTINCT FROM 'closed', airport_id) = 1
)
SELECT observation_dt, code AS departure_airport, state AS status,
       airport_id, type, name, iso_region, cnt
FROM counts LEFT JOIN directory USING (code)
"""

REGION_ROLLUP = f"""
WITH {DEPARTURES}, {_PRIMARY_AIRPORTS}, placed AS (
    SELECT strftime(observation_dt, '%Y%m') AS month_key, iso_region, type, status,
           departure_airport
    FROM departures LEFT JOIN primary_airports ON departure_airport = iata_code
)
SELECT CASE grouping(month_key, iso_region, type)
           WHEN 0 THEN 'type' WHEN 1 THEN 'region' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       month_key, iso_region, type, count(*) AS flight_count,
       count(*) FILTER (status = 'delayed') AS delayed_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_count,
       count(DISTINCT departure_airport) AS airport_count
FROM placed GROUP BY ROLLUP (month_key, iso_region, type) HAVING count(*) > 0
"""

MOST_DISRUPTED_AIRPORTS = f"""
WITH {DEPARTURES}, {_PRIMARY_AIRPORTS}, counts AS (
    SELECT strftime(observation_dt, '%Y%m') AS month_key, iso_region, departure_airport, name,
           count(*) AS disrupted_count
    FROM departures JOIN primary_airports ON departure_airport = iata_code
    WHERE status IN ('delayed', 'cancelled') GROUP BY ALL
)
SELECT month_key, iso_region,
       CAST(row_number() OVER (PARTITION BY month_key, iso_region
            ORDER BY disrupted_count DESC, departure_airport) AS INT) AS rank_no,
       departure_airport, name, disrupted_count,
       disrupted_count / sum(disrupted_count) OVER (PARTITION BY month_key, iso_region)
           AS region_share
FROM counts QUALIFY rank_no <= 3
"""
