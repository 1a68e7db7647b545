"""DuckDB SQL reference implementations of the exact airport reports, used to verify them in tests."""

from flightloom.plans.mart.duckdb_sql import DEPARTURES

_DAILY = f"""
{DEPARTURES}, daily AS (
    SELECT departure_airport, observation_dt, count(*) AS flown,
           count(*) FILTER (status IN ('delayed', 'cancelled')) AS disrupted
    FROM departures WHERE departure_airport IS NOT NULL GROUP BY ALL
), period AS (
    SELECT departure_airport,
           CAST(unnest(range(DATE '2025-11-01', DATE '2026-02-01', INTERVAL 1 DAY)) AS DATE)
               AS observation_dt
    FROM (SELECT DISTINCT departure_airport FROM daily)
)"""

_ROUTE_FLIGHTS = """
route_flights AS (
    SELECT * FROM flights
    WHERE regexp_full_match(departure_airport, '[A-Z]{3}')
      AND regexp_full_match(arrival_airport, '[A-Z]{3}') AND departure_airport <> arrival_airport
)"""

STATUS_SHARES = f"""
WITH {DEPARTURES}
SELECT observation_dt, departure_airport, count(*) AS flight_count,
       count(*) FILTER (status = 'scheduled') AS scheduled_count,
       count(*) FILTER (status = 'delayed') AS delayed_count,
       count(*) FILTER (status = 'departed') AS departed_count,
       count(*) FILTER (status = 'arrived') AS arrived_count,
       count(*) FILTER (status = 'cancelled') AS cancelled_count,
       count(*) FILTER (status = 'diverted') AS diverted_count,
       flight_count - scheduled_count - delayed_count - departed_count - arrived_count
           - cancelled_count - diverted_count AS other_count,
       (delayed_count + cancelled_count) / flight_count AS disrupted_share
FROM departures GROUP BY observation_dt, departure_airport
"""

ROLLING_WEEK = f"""
WITH {_DAILY}, aged AS (
    SELECT period.*, period.observation_dt - daily.observation_dt AS age, flown, disrupted
    FROM period JOIN daily USING (departure_airport)
)
SELECT departure_airport, observation_dt,
       CAST(sum(if(age = 0, flown, 0)) AS BIGINT) AS flight_count,
       CAST(sum(if(age BETWEEN 0 AND 6, flown, 0)) AS BIGINT) AS week_count,
       sum(if(age BETWEEN 0 AND 6, disrupted, 0)) / nullif(week_count, 0) AS week_disrupted_share,
       CAST(week_count - sum(if(age BETWEEN 7 AND 13, flown, 0)) AS BIGINT) AS week_change
FROM aged GROUP BY departure_airport, observation_dt
"""

VOLUME_OUTLIERS = f"""
WITH {_DAILY}, usual AS (
    SELECT departure_airport, observation_dt, coalesce(flown, 0) AS flight_count,
           median(coalesce(flown, 0))
               OVER (PARTITION BY departure_airport, dayofweek(observation_dt)) AS usual_count
    FROM period LEFT JOIN daily USING (departure_airport, observation_dt)
)
SELECT *, median(abs(flight_count - usual_count))
              OVER (PARTITION BY departure_airport, dayofweek(observation_dt)) AS spread
FROM usual QUALIFY abs(flight_count - usual_count) > 3 * greatest(spread, 1)
"""

DISRUPTION_STREAKS = f"""
WITH {_DAILY}, bad AS (
    SELECT *, observation_dt - lag(observation_dt)
                  OVER (PARTITION BY departure_airport ORDER BY observation_dt) AS step
    FROM daily WHERE 3 * disrupted >= flown
), numbered AS (
    SELECT *, count(*) FILTER (step > 1)
                  OVER (PARTITION BY departure_airport ORDER BY observation_dt) AS spell
    FROM bad
)
SELECT departure_airport, min(observation_dt) AS first_dt, max(observation_dt) AS last_dt,
       CAST(count(*) AS INT) AS day_count, CAST(sum(flown) AS BIGINT) AS flight_count,
       CAST(sum(disrupted) AS BIGINT) AS disrupted_count
FROM numbered GROUP BY departure_airport, spell HAVING count(*) >= 2
"""

PEAK_HOURS = f"""
WITH {DEPARTURES}, windows AS (
    SELECT *, count(*) OVER (PARTITION BY departure_airport ORDER BY epoch_us(departure_time)
                             RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS inside
    FROM departures WHERE departure_airport IS NOT NULL
)
SELECT departure_airport, observation_dt,
       first(departure_time ORDER BY inside DESC, departure_time) AS peak_start,
       max(inside) AS peak_count, count(*) AS flight_count
FROM windows GROUP BY ALL
"""

EARLIEST_FROM_HUB = f"""
WITH RECURSIVE {_ROUTE_FLIGHTS}, legs AS MATERIALIZED (
    SELECT departure_airport, arrival_airport, arrival_time, epoch_us(departure_time) AS leaves,
           CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS leaves_on,
           CAST(arrival_time AT TIME ZONE 'UTC' AS DATE) AS lands_on
    FROM route_flights WHERE arrival_time > departure_time AND status IS DISTINCT FROM 'cancelled'
), hub AS (
    SELECT departure_airport FROM legs GROUP BY ALL
    ORDER BY count(*) DESC, departure_airport LIMIT 1
), journeys AS (
    SELECT leaves_on AS start_dt, arrival_airport AS airport, arrival_time AS arrived
    FROM legs SEMI JOIN hub USING (departure_airport) WHERE lands_on < leaves_on + 2
    UNION
    SELECT start_dt, arrival_airport, arrival_time
    FROM journeys
    JOIN (SELECT *, unnest([leaves_on, leaves_on - 1]) AS since FROM legs)
      ON departure_airport = airport AND since = start_dt AND lands_on < start_dt + 2
     AND leaves >= epoch_us(arrived) + 1800000000
)
SELECT start_dt, airport, min(arrived) AS earliest_arrival
FROM journeys ANTI JOIN hub ON airport = departure_airport GROUP BY ALL
"""
