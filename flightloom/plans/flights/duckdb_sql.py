"""DuckDB SQL reference implementations of the flight reports, used to verify them in tests."""

from flightloom.plans.feed.duckdb_sql import nullify_tokens

ENRICHED_FLIGHTS = """
SELECT flight_id, departure_time, departure_airport, status, flights.remark AS remark_flights,
       airport_id, type, name, iso_region, airports.remark AS remark_airports
FROM flights JOIN airports ON departure_airport = iata_code
"""

EXPORTED_FLIGHTS = f"""
SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS ds, flight_id, departure_time,
       {nullify_tokens("departure_airport")} AS departure_airport, {nullify_tokens("status")} AS status,
       delay_minutes, {nullify_tokens("remark")} AS remark
FROM flights
"""

LATEST_UPDATES = """
deciding AS (
    SELECT * FROM flight_updates
    QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, update_id DESC) = 1
)"""

MERGED_FLIGHTS = f"""
WITH {LATEST_UPDATES}
SELECT flight_id, departure_time, departure_airport, status, delay_minutes, flight_number,
       CAST(NULL AS BIGINT) AS update_id
FROM flights ANTI JOIN deciding USING (flight_id)
UNION ALL
SELECT flight_id, deciding.departure_time, deciding.departure_airport, deciding.status,
       deciding.delay_minutes, flight_number, update_id
FROM deciding LEFT JOIN flights USING (flight_id) WHERE NOT is_deleted
"""

_LAGGED_UPDATES = """
neighbours AS (
    SELECT *, lag(is_deleted) OVER life AS was_deleted, lag(status) OVER life AS from_status,
           lag(changed_at) OVER life AS since, lead(changed_at) OVER life AS until,
           row_number() OVER life AS place
    FROM (SELECT DISTINCT ON (update_id) * FROM flight_updates)
    WINDOW life AS (PARTITION BY flight_id ORDER BY changed_at, update_id)
)"""

STATUS_PERIODS = f"""
WITH {_LAGGED_UPDATES}, numbered AS (
    SELECT *, count(*) FILTER (was_deleted IS NOT false OR from_status IS DISTINCT FROM status)
                  OVER (PARTITION BY flight_id ORDER BY place) AS period
    FROM neighbours WHERE NOT is_deleted
)
SELECT flight_id, CAST(period AS INT) AS period_no, status, min(changed_at) AS valid_from,
       last(until ORDER BY place) AS valid_to, count(*) AS update_count
FROM numbered GROUP BY ALL
"""

DAY_END_STATUS_COUNTS = f"""
WITH periods AS (
    SELECT status, CAST(valid_from AT TIME ZONE 'UTC' AS DATE) AS opened,
           CAST(valid_to AT TIME ZONE 'UTC' AS DATE) AS closed
    FROM ({STATUS_PERIODS})
), span AS (
    SELECT CAST(min(changed_at) AT TIME ZONE 'UTC' AS DATE) AS first_day,
           CAST(max(changed_at) AT TIME ZONE 'UTC' AS DATE) AS last_day
    FROM flight_updates
), days AS (
    SELECT first_day + CAST(step AS INT) AS observation_dt
    FROM (SELECT first_day, unnest(range(last_day - first_day + 1)) AS step FROM span)
)
SELECT observation_dt, status, count(*) FILTER (opened = observation_dt) AS entered_count,
       count(*) FILTER (closed = observation_dt) AS left_count,
       count(*) FILTER (closed IS NULL OR closed > observation_dt) AS flight_count
FROM days JOIN periods ON observation_dt BETWEEN opened AND coalesce(closed, observation_dt)
GROUP BY ALL
"""

STATUS_TRANSITIONS = f"""
WITH {_LAGGED_UPDATES}, moves AS (
    SELECT from_status, status AS to_status, (epoch_us(changed_at) - epoch_us(since)) / 1e6 AS taken
    FROM neighbours WHERE NOT is_deleted AND NOT was_deleted
)
SELECT from_status, to_status, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS move_share,
       median(taken) AS median_seconds, max(taken) AS max_seconds
FROM moves GROUP BY from_status, to_status
"""

KNOCK_ON_CHAINS = """
WITH legs AS (
    SELECT tail_number, departure_time, flight_id, max(delay_minutes) AS delay
    FROM flights WHERE tail_number IS NOT NULL AND departure_time IS NOT NULL GROUP BY ALL
), linked AS (
    SELECT *, lag(delay) OVER rotation >= 15
              AND epoch_us(departure_time) - epoch_us(lag(departure_time) OVER rotation)
                  <= 21600000000 AS continues
    FROM legs WINDOW rotation AS (PARTITION BY tail_number ORDER BY departure_time, flight_id)
), chained AS (
    SELECT *, count(*) FILTER (continues IS NOT true)
                  OVER (PARTITION BY tail_number ORDER BY departure_time, flight_id) AS chain_no
    FROM linked WHERE delay >= 15
)
SELECT tail_number, departure_time, flight_id, first(flight_id) OVER chain AS root_flight_id,
       CAST(row_number() OVER chain - 1 AS INT) AS depth,
       CAST(sum(delay) OVER chain AS BIGINT) AS chain_minutes
FROM chained WINDOW chain AS (PARTITION BY tail_number, chain_no ORDER BY departure_time, flight_id)
"""

DELAY_FOLLOW_UPS = """
SELECT notices.flight_id, recorded_at, count(update_id) AS update_count,
       min(changed_at) AS first_changed_at,
       first(status ORDER BY changed_at, update_id) AS first_status
FROM (SELECT DISTINCT flight_id, recorded_at FROM flights
      WHERE status = 'delayed' AND recorded_at IS NOT NULL) AS notices
LEFT JOIN (SELECT DISTINCT ON (update_id) * FROM flight_updates) AS updates
  ON notices.flight_id = updates.flight_id
 AND epoch_us(changed_at) BETWEEN epoch_us(recorded_at) AND epoch_us(recorded_at) + 7200000000
GROUP BY ALL
"""
