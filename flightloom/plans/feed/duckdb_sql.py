"""DuckDB SQL reference implementations of the feed reports, used as expected results in tests."""

from flightloom.functions.values import NULL_TOKENS


def nullify_tokens(expr: str) -> str:
    """Return SQL that replaces null tokens in ``expr`` with null."""
    return f"if({expr} IN {NULL_TOKENS}, NULL, {expr})"


def as_integer(expr: str) -> str:
    """Return SQL that parses ``expr`` as an integer, or null if invalid."""
    return f"if(regexp_full_match({expr}, '[+-]?[0-9]+'), TRY_CAST({expr} AS BIGINT), NULL)"


def as_number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a double, or null if invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return (
        f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST({expr} AS DOUBLE), NULL)"
    )


def as_boolean(expr: str) -> str:
    """Return SQL that parses ``expr`` as a boolean, or null if invalid."""
    return f"CASE lower({expr}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def as_time(expr: str) -> str:
    """Return SQL that parses ``expr`` as a timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?"
    return rf"""TRY_CAST(CASE
        WHEN regexp_full_match({expr}, '{pattern}') THEN {expr} || 'Z'
        WHEN regexp_full_match({expr}, '{pattern}(Z|[+-]\d\d:\d\d)') THEN {expr}
    END AS TIMESTAMPTZ)"""


def field(name: str) -> str:
    """Return SQL that looks up a column's value by name in the ``records`` relation."""
    return f"texts[list_position(header, '{name}')]"


INFERRED_TYPE = f"""CASE
    WHEN count(value) = 0 THEN 'string'
    WHEN count({as_integer("value")}) = count(value) THEN 'bigint'
    WHEN count({as_number("value")}) = count(value) THEN 'double'
    WHEN count({as_boolean("value")}) = count(value) THEN 'boolean'
    ELSE 'string' END"""

_FIELD = r'(?:"(?:[^"]|"")*"|[^",\r\n][^,\r\n]*|)'

DATA_FILES = r"""
objects AS (
    SELECT *, TRY_CAST(regexp_extract(file_key, '^(\d{4}-\d\d-\d\d)/', 1) AS DATE) AS ds,
           regexp_matches('/' || file_key || '/', '/[/_.]') AS hidden
    FROM feed_files
), data_files AS (
    SELECT * FROM objects WHERE ds IS NOT NULL AND NOT hidden AND body <> ''
)"""

# Defines the CTEs `files` (all data files), `records` (from valid files) and `cells` (one row per
# record and column, plus a placeholder row with no record for each column of a valid file).
PARSED_FEED = rf"""
{DATA_FILES}, texts AS (
    SELECT file_key, ds, modified_at, regexp_replace(body, '^\x{{FEFF}}', '') AS text
    FROM data_files
), cut AS MATERIALIZED (
    SELECT file_key, ds, modified_at,
           regexp_full_match(text, '{_FIELD}(?:[,\r\n]{_FIELD})*') AS well_quoted,
           [[if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
             FOR f IN regexp_extract_all(line || ',', '({_FIELD}),', 1)]
            FOR line IN regexp_extract_all(text || chr(10), '({_FIELD}(?:,{_FIELD})*)[\r\n]', 1)
            IF line <> ''] AS lines
    FROM texts
), judged AS (
    SELECT *, well_quoted AND len(lines) > 0
              AND list_max([len(line) FOR line IN lines]) = len(lines[1]) AS sound,
           list_transform(lines[1],
                          lambda title, i: [if(title = '', 'Unnamed: ' || (i - 1), title)])
               AS titles
    FROM cut
), files AS MATERIALIZED (
    SELECT file_key, ds, modified_at, sound, if(sound, lines[2:], NULL) AS lines,
           if(sound, list_reduce(titles, lambda taken, title: list_append(taken, list_filter(
               title || list_transform(range(1, len(taken) + 1), lambda n: title[1] || '.' || n),
               lambda name: NOT list_contains(taken, name))[1])), NULL) AS header
    FROM judged
), records AS (
    SELECT * EXCLUDE (line), [{nullify_tokens("f")} FOR f IN line] AS texts
    FROM (SELECT file_key, ds, modified_at, header, unnest(lines) AS line,
                 generate_subscripts(lines, 1) AS record_no
          FROM files)
), cells AS (
    SELECT file_key, ds, record_no, CAST(generate_subscripts(header, 1) AS INT) AS column_no,
           unnest(header) AS column_name, unnest(texts) AS value
    FROM (FROM records UNION ALL BY NAME SELECT file_key, ds, header FROM files)
), file_columns AS (
    SELECT file_key, ds, column_no, column_name, {INFERRED_TYPE} AS column_type,
           count(record_no) AS row_count, count(value) AS filled_count
    FROM cells GROUP BY file_key, ds, column_no, column_name
), day_columns AS (
    SELECT ds, column_name, {INFERRED_TYPE} AS column_type FROM cells GROUP BY ds, column_name
)"""

OBJECT_VALIDATION = f"""
WITH {PARSED_FEED}
SELECT file_key,
       CASE WHEN objects.ds IS NULL THEN 'stray' WHEN hidden THEN 'hidden'
            WHEN body = '' THEN 'empty' WHEN sound THEN 'sound' ELSE 'broken' END AS verdict,
       CAST(len(header) AS INT) AS column_count, len(lines) AS row_count,
       len([line FOR line IN lines IF len(line) < len(header)]) AS short_count
FROM objects LEFT JOIN files USING (file_key)
"""

FILE_SCHEMAS = f"""
WITH {PARSED_FEED}
SELECT file_key, column_no, column_name, column_type, row_count - filled_count AS missing_count
FROM file_columns
"""

DAY_SCHEMAS = f"""
WITH {PARSED_FEED}
SELECT ds, column_name,
       CAST(row_number() OVER (PARTITION BY ds ORDER BY min((file_key, own.column_no))) AS INT)
           AS column_no,
       merged.column_type, count(*) AS file_count,
       count(*) FILTER (filled_count > 0 AND own.column_type <> merged.column_type) AS widened_files
FROM file_columns AS own JOIN day_columns AS merged USING (ds, column_name)
GROUP BY ds, column_name, merged.column_type
"""

SCHEMA_DRIFT = f"""
WITH {PARSED_FEED}, days AS (
    SELECT ds, map(list(column_name), list(column_type)) AS types FROM day_columns GROUP BY ds
), steps AS (
    SELECT *, lag(ds) OVER (ORDER BY ds) AS previous_ds, lag(types) OVER (ORDER BY ds) AS earlier
    FROM days QUALIFY previous_ds IS NOT NULL
), names AS (
    SELECT *, unnest(list_distinct(map_keys(types) || map_keys(earlier))) AS column_name FROM steps
)
SELECT ds, previous_ds, column_name,
       CASE WHEN earlier[column_name] IS NULL THEN 'added'
            WHEN types[column_name] IS NULL THEN 'removed' ELSE 'retyped' END AS change_kind,
       earlier[column_name] AS old_type, types[column_name] AS new_type
FROM names WHERE old_type IS DISTINCT FROM new_type
"""

COLUMN_PROFILE = f"""
WITH {PARSED_FEED}, frequencies AS (
    SELECT ds, column_name, value, count(value) AS n FROM cells GROUP BY ALL
), days AS (
    SELECT ds, CAST(sum(len(lines)) AS BIGINT) AS record_count FROM files GROUP BY ds
)
SELECT ds, column_name, record_count, CAST(sum(n) AS BIGINT) AS filled_count,
       count(value) AS distinct_count, CAST(max(length(value)) AS INT) AS max_length,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_count
FROM frequencies JOIN days USING (ds) GROUP BY ALL
"""

DUPLICATE_FILES = f"""
WITH {DATA_FILES}
SELECT file_key, first(file_key) OVER copies AS original_key,
       count(*) OVER (PARTITION BY body) AS copy_count, ds = first(ds) OVER copies AS same_day
FROM data_files WINDOW copies AS (PARTITION BY body ORDER BY modified_at, file_key)
QUALIFY file_key <> original_key
"""

DEDUPLICATED_MESSAGES = f"""
WITH {PARSED_FEED}, messages AS (
    SELECT *, {as_integer(field("message_id"))} AS message_id FROM records
)
SELECT message_id, ds, file_key, {field("flight_number")} AS flight_number,
       {field("departure_airport")} AS departure_airport, {field("status")} AS status,
       if(message_id IS NULL, 1, count(*) OVER (PARTITION BY message_id)) AS copy_count
FROM messages
QUALIFY message_id IS NULL
     OR row_number() OVER (PARTITION BY message_id ORDER BY modified_at, file_key, record_no) = 1
"""

REPARTITION_SUMMARY = f"""
WITH {PARSED_FEED}
SELECT CAST(departs AT TIME ZONE 'UTC' AS DATE) AS departure_dt, ds, count(*) AS record_count,
       count(DISTINCT file_key) AS file_count, min(departs) AS first_departure,
       max(departs) AS last_departure
FROM (SELECT *, {as_time(field("departure_time"))} AS departs FROM records) GROUP BY ALL
"""

ARRIVAL_GAPS = f"""
WITH {DATA_FILES}, landings AS (
    SELECT lag(modified_at) OVER (ORDER BY modified_at) AS gap_start, modified_at AS gap_end,
           min(file_key) AS next_file_key
    FROM data_files GROUP BY modified_at
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       next_file_key
FROM landings WHERE epoch_us(gap_end) - epoch_us(gap_start) > 900000000
"""

LANDING_LAG = f"""
WITH {PARSED_FEED}, lags AS (
    SELECT ds, (epoch_us(modified_at) - epoch_us({as_time(field("reported_at"))})) / 1e6 AS taken
    FROM records
)
SELECT ds, count(*) AS record_count, median(taken) AS median_seconds, max(taken) AS max_seconds
FROM lags WHERE taken IS NOT NULL GROUP BY ds
"""

POLL_AUDIT = f"""
WITH {DATA_FILES}, sightings AS (
    SELECT file_key, started_at, file_key = max(file_key) OVER (PARTITION BY run_id) AS picked
    FROM data_files JOIN schedule_runs
      ON ds = CAST(interval_start AT TIME ZONE 'UTC' AS DATE) AND modified_at <= started_at
    WHERE job_name = 'feed_copy' AND outcome = 'success'
)
SELECT file_key, ds, count(picked) AS seen_count, count(*) FILTER (picked) AS picked_count,
       min(started_at) FILTER (picked) AS first_picked_at,
       CASE WHEN picked_count > 0 THEN 'picked' WHEN seen_count > 0 THEN 'superseded'
            ELSE 'unseen' END AS verdict
FROM data_files LEFT JOIN sightings USING (file_key) GROUP BY file_key, ds
"""

MISSED_FILES = f"""
WITH {PARSED_FEED}, timed AS (
    SELECT ds, modified_at, coalesce(len(lines), 0) AS n,
           (SELECT max(started_at) FROM schedule_runs
            WHERE job_name = 'feed_compact' AND outcome = 'success'
              AND CAST(interval_start AT TIME ZONE 'UTC' AS DATE) = ds) AS compacted_at
    FROM files
)
SELECT ds, compacted_at, count(*) AS file_count, CAST(sum(n) AS BIGINT) AS record_count,
       CAST(sum(if(modified_at <= compacted_at, 0, 1)) AS BIGINT) AS missed_files,
       CAST(sum(if(modified_at <= compacted_at, 0, n)) AS BIGINT) AS missed_records
FROM timed GROUP BY ALL
"""

RECONCILED_FLIGHTS = f"""
WITH {PARSED_FEED}, feed AS (
    SELECT {field("flight_number")} AS flight_number,
           {as_time(field("departure_time"))} AS departure_time,
           count(*) AS n, list(DISTINCT {field("status")}) AS statuses
    FROM records GROUP BY ALL
), warehouse AS (
    SELECT flight_number, departure_time, count(*) AS n, list(DISTINCT status) AS statuses
    FROM flights GROUP BY ALL
)
SELECT flight_number, departure_time, coalesce(feed.n, 0) AS feed_records,
       coalesce(warehouse.n, 0) AS warehouse_rows,
       CASE WHEN warehouse.n IS NULL THEN 'feed_only' WHEN feed.n IS NULL THEN 'warehouse_only'
            WHEN list_has_any(feed.statuses, warehouse.statuses) THEN 'agree'
            ELSE 'differ' END AS verdict
FROM feed FULL JOIN warehouse USING (flight_number, departure_time)
WHERE flight_number IS NOT NULL
  AND CAST(departure_time AT TIME ZONE 'UTC' AS DATE)
      BETWEEN (SELECT min(ds) FROM data_files) AND (SELECT max(ds) FROM data_files)
"""

_DETAILS = {
    **{
        name: field(name)
        for name in ("departure_airport", "arrival_airport", "status", "gate")
    },
    "delay_minutes": as_number(field("delay_minutes")),
}
_LAST_KNOWN = ", ".join(
    f"last({expr} ORDER BY reported_at, file_key, record_no)"
    f" FILTER ({expr} IS NOT NULL) AS {name}"
    for name, expr in _DETAILS.items()
)
_FIRST_REACHED = ", ".join(
    f"min(reported_at) FILTER ({field('status')} = '{stage}') AS {stage}_at"
    for stage in ("check_in", "boarding", "departed", "arrived", "cancelled")
)

FLIGHT_MILESTONES = f"""
WITH {PARSED_FEED}, messages AS (
    SELECT *, {field("flight_number")} AS flight_number,
           {as_time(field("departure_time"))} AS departure_time,
           {as_time(field("reported_at"))} AS reported_at
    FROM records
)
SELECT flight_number, departure_time, {_LAST_KNOWN}, {_FIRST_REACHED}, count(*) AS record_count
FROM messages
WHERE flight_number IS NOT NULL AND departure_time IS NOT NULL AND reported_at IS NOT NULL
GROUP BY flight_number, departure_time
"""
