"""Generate small test tables with a high proportion of edge cases.

All data is synthetic, including the deliberately corrupted CSV bodies. Values are sampled from
short lists so that ties, duplicates, nulls and boundary values occur frequently.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BOM = "\N{BYTE ORDER MARK}"
MICROSECOND = timedelta(microseconds=1)

AIRPORT_CODES = ["AAA"] * 8 + ["BBB", "CCC", "DDD", "EEE"] * 3
AIRPORT_CODES += ["ZZZ", "aaa", "AAA ", " bbb", "", " ", None]
AIRPORT_CODES += ["ÄÄÄ", "äää", "AAA\n", "NA"]
STATUSES = ["delayed", "cancelled"] * 5 + [
    "arrived",
    "departed",
    "scheduled",
    "diverted",
]
STATUSES += [
    "Delayed",
    "arrived ",
    "",
    None,
    "null",
    "задержан",
    "\N{AIRPLANE DEPARTURE}",
    "ﬁnal",
]
REMARKS = [
    None,
    None,
    "",
    "NA",
    " NA",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
]
REMARKS += [" pad ", "two\nlines", "cr\rlf\r\nend\n", "\r", "#note", "\t", "привет"]
REMARKS += [BOM + "x", "long " * 2000]

# Dates around a DST transition, the year boundary and the reporting period boundaries.
DAYS = [
    "2025-10-25",
    "2025-10-31",
    "2025-11-01",
    "2025-11-02",
    "2025-12-24",
    "2025-12-25",
]
DAYS += [
    "2025-12-29",
    "2025-12-30",
    "2025-12-31",
    "2026-01-01",
    "2026-01-17",
    "2026-01-18",
]
DAYS += ["2026-01-30", "2026-01-31", "2026-02-01"]
FEED_DAYS = ["2025-12-28", "2025-12-29", "2025-12-30", "2025-12-31", "2026-01-02"]

OFFSETS = [
    timedelta(minutes=m)
    for m in (0, 0, 15, 30, 30, 60, 60, 120, 360, 1440, -30, 20_000)
]
JITTER_OFFSETS = [timedelta(0)] * 6 + [MICROSECOND, -MICROSECOND]


def _midnight(day: str) -> datetime:
    return datetime.fromisoformat(day).replace(tzinfo=UTC)


def _random_timestamp(rng: random.Random, days: list[str] = DAYS) -> datetime:
    minutes = rng.choice(
        [0, 0, 30 * rng.randrange(48), 30 * rng.randrange(48), 23 * 60 + 30]
    )
    return (
        _midnight(rng.choice(days))
        + timedelta(minutes=minutes)
        + rng.choice(JITTER_OFFSETS)
    )


def _add_random_offset(rng: random.Random, timestamp: datetime) -> datetime:
    return timestamp + rng.choice(OFFSETS) + rng.choice(JITTER_OFFSETS)


def _randomly_nullify(rng: random.Random, value):
    return None if rng.random() < 0.06 else value


def _generate_flights(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(900):
        departure_time = _random_timestamp(rng)
        rows.append(
            {
                "flight_id": rng.choice(
                    [7, rng.randrange(-20, 400), rng.randrange(-20, 400)]
                ),
                "departure_time": _randomly_nullify(rng, departure_time),
                "departure_airport": rng.choice(AIRPORT_CODES),
                "status": rng.choice(STATUSES),
                "flight_number": _randomly_nullify(rng, f"QX{rng.randrange(3)}"),
                "airline": rng.choice(["QX", "QY", "", None]),
                "tail_number": rng.choice(["T1", "T1", "T2", "t1", "", None]),
                "arrival_airport": rng.choice([*AIRPORT_CODES, "END"]),
                "arrival_time": _randomly_nullify(
                    rng, _add_random_offset(rng, departure_time)
                ),
                "delay_minutes": rng.choice(
                    [None, -5, 0, 14, 15, 15, 40, 9999, 2**31 - 1]
                ),
                "remark": rng.choice(REMARKS),
                "recorded_at": _randomly_nullify(
                    rng, _add_random_offset(rng, departure_time)
                ),
            }
        )
    chain_airports = [f"X{letter}X" for letter in "ABCDEFGHIJKLM"]
    for origin, destination in [
        *zip(chain_airports, chain_airports[1:]),
        ("YYB", "YYA"),
        ("YYA", "YYB"),
    ]:
        route = {"departure_airport": origin, "arrival_airport": destination}
        rows.append(rng.choice(rows) | route)
    return rows + rng.choices(rows, k=60)


def _generate_updates(rng: random.Random, flights: list[dict]) -> list[dict]:
    rows = []
    for update_id in rng.sample(range(-100, 5000), 600):
        flight = rng.choice(flights)
        changed_at = _add_random_offset(
            rng, flight["recorded_at"] or _random_timestamp(rng)
        )
        rows.append(
            {
                "update_id": update_id,
                "flight_id": (
                    flight["flight_id"]
                    if rng.random() < 0.9
                    else 1000 + rng.randrange(20)
                ),
                "changed_at": changed_at,
                "received_at": _add_random_offset(rng, changed_at),
                "is_deleted": rng.random() < 0.2,
                "departure_time": _randomly_nullify(
                    rng, _random_timestamp(rng, [*DAYS, "2026-03-08"])
                ),
                "departure_airport": rng.choice(AIRPORT_CODES),
                "status": rng.choice(
                    ["delayed", "delayed", "cancelled", None, None, ""]
                ),
                "delay_minutes": rng.choice([None, -5, 30]),
            }
        )
    return rows + rng.choices(rows, k=80)


def _generate_airports(rng: random.Random) -> list[dict]:
    zones = [
        "America/New_York",
        "America/St_Johns",
        "Pacific/Kiritimati",
        "Asia/Kathmandu",
        "EST",
    ]
    zones += ["ROC", "+03:00", "america/new_york", "Nowhere/Unknown", "", None]
    codes = [
        "AAA",
        "BBB",
        "BBB",
        "BBB",
        "CCC",
        "CCC",
        "DDD",
        "ddd ",
        "EEE",
        "UUU",
        "ÄÄÄ",
        "NA",
        "",
    ]
    ids = rng.sample(range(99), 16)
    rows = [
        {
            "airport_id": airport_id,
            "type": rng.choice(["closed", "closed", "large_airport", "heliport", None]),
            "name": rng.choice(["Alpha", "Beta", "", None]),
            "iso_region": rng.choice(["R-1", "R-1", "R-2", None]),
            "iata_code": code,
            "time_zone": zones[index % len(zones)],
            "remark": rng.choice(REMARKS),
        }
        for index, (airport_id, code) in enumerate(zip(ids, codes + [None] * 3))
    ]
    return [*rows, rows[1] | {"airport_id": 100}]


def _generate_job_runs(rng: random.Random) -> list[dict]:
    rows = []
    for run_id in range(150):
        job = rng.choice(["feed_copy", "feed_copy", "feed_compact", "status_mart"])
        start = _random_timestamp(rng, DAYS if job == "status_mart" else FEED_DAYS[1:])
        hours = (
            rng.choice([24, 24, 24, 72, 12, 0, -24]) if job == "status_mart" else 0.25
        )
        end = start + timedelta(hours=hours)
        row = {
            "job_name": job,
            "interval_start": start,
            "interval_end": end,
            "started_at": end,
        }
        row |= {"attempt": 1, "outcome": rng.choice(["success"] * 4 + ["failed", None])}
        rows.append({"run_id": run_id} | row)
        if run_id % 10 == 0:
            rows.append({"run_id": 1000 + run_id} | row)
    return rows


def _random_timestamp_string(rng: random.Random) -> str:
    utc_ts = _random_timestamp(rng, FEED_DAYS[1:4])
    local_ts = (utc_ts + timedelta(hours=5, minutes=30)).replace(tzinfo=None)
    naive_ts = utc_ts.replace(tzinfo=None)
    valid = [
        str(utc_ts),
        f"{naive_ts.isoformat()}Z",
        str(naive_ts),
        f"{local_ts}+05:30",
    ]
    invalid = [
        "soon",
        "2025-02-30 10:00:00",
        "2025-12-30",
        "2025-12-30 24:00:00",
        f" {naive_ts}",
    ]
    invalid += [
        "2025-12-30 10:00:60",
        "2025-12-30 10:00:00.1234567",
        "2025-12-30 10:00:00+03",
    ]
    return rng.choice(valid if rng.random() < 0.85 else invalid)


def _random_field_value(rng: random.Random, column: str) -> str:
    if rng.random() < 0.08:
        return rng.choice(["", "NA", "n/a", "#N/A N/A", "-1.#IND", "None"])
    if column in ("reported_at", "departure_time"):
        return _random_timestamp_string(rng)
    common, rare = {
        "message_id": (["1", str(rng.randrange(150)), "+007"], ["x", " 1", "1\n"]),
        "flight_number": (["QX0", "QX1", "QX2"], ["qx0"]),
        "delay_minutes": (
            ["-3", "15", "9223372036854775807"],
            ["12.5", "9223372036854775808"],
        ),
        "load_factor": (
            ["0.5", "5.", ".5", "5e-1", "1"],
            [".", "1e", "12D", "Infinity", "١٢"],
        ),
        "charter": (["true", "FALSE", "tRuE"], ["y", "1"]),
        "gate": (["12", "007"], ["12D", "0x1F", 'in"side']),
        "status": (STATUSES, STATUSES),
        "departure_airport": (AIRPORT_CODES, AIRPORT_CODES),
    }.get(column, (REMARKS, REMARKS))
    return rng.choice(rare if rng.random() < 0.03 else common) or ""


def _random_csv_body(rng: random.Random) -> str:
    header = [
        "message_id",
        "reported_at",
        "flight_number",
        "departure_time",
        "departure_airport",
    ]
    header += ["status", "delay_minutes", "load_factor", "charter", "gate", "remark"]
    if rng.random() < 0.5:
        extras = ["", "", "remark", "remark.1", "Status", "ds", "DS"]
        extras += ["a.b `c`", "x,\ny", "file_key"]
        header = rng.sample(header, rng.randrange(6, 12)) + rng.choices(
            extras, k=rng.randrange(4)
        )

    def format_row(fields: list[str]) -> str:
        def format_field(text: str) -> str:
            can_omit_quotes = (
                not text.startswith('"')
                and not set(text) & set(",\r\n")
                and len(fields) > 1
            )
            return (
                text
                if can_omit_quotes and rng.random() < 0.9
                else '"' + text.replace('"', '""') + '"'
            )

        return ",".join(map(format_field, fields))

    lines = [format_row(header)]
    for _ in range(rng.choice([0, 1, 4, 7, 9])):
        n_fields = len(header) if rng.random() < 0.9 else rng.randrange(1, len(header))
        lines.append(
            format_row(
                [_random_field_value(rng, column) for column in header[:n_fields]]
            )
        )
    line_end = rng.choice(["\n", "\n", "\r\n", "\r", "\n\n"])
    return (
        rng.choice(["", "", BOM, "\r\n"])
        + line_end.join(lines)
        + rng.choice(["", line_end])
    )


def _generate_feed_files(rng: random.Random) -> list[dict]:
    name_templates = ["part_{}.csv", "part_{}", "late/part {} (1).CSV"]
    name_templates += ["a+b%20{}.csv.gz", "[{}]*?#.csv", "к=я{}"]
    bodies = {
        f"{rng.choice(FEED_DAYS)}/{rng.choice(name_templates).format(number)}": _random_csv_body(
            rng
        )
        for number in range(70)
    }
    duplicate_bodies = rng.choices(list(bodies.values())[:3], k=8)
    bodies |= {
        f"{rng.choice(FEED_DAYS)}/again/{n}.csv": body
        for n, body in enumerate(duplicate_bodies)
    }
    bodies |= {
        "2025-12-29/again/marked.csv": BOM + duplicate_bodies[0],
        "2025-12-29/long.csv": "a,b\n1,2,\n",
        "2025-12-29/unclosed.csv": 'a,b\n1,"2\n3,4\n',
        "2025-12-29/trailing.csv": 'a,b\n"1" ,2\n',
        "2025-12-29/blank.csv": BOM + "\r\n\n",
        "2025-12-30/at 12:30.csv": 'remark\n""\nx\n',
        "2026-01-03/a.csv": "status\narrived\n",
        "2026-01-03/b.csv": '"status\n',
        "2026-01-04/only_header.csv": "message_id,remark",
        "2026-01-05/numbers.csv": (
            "message_id,flight_number,status,remark\n1,007,TRUE,2\n2.5,8,false,.5"
        ),
        "2026-01-06/broken.csv": "a\n1,2",
        "2026-01-07/_SUCCESS": "",
        "2026-01-07/empty.csv": "",
    }
    ignored = [
        "2025-12-30/_tmp/a.csv",
        "2025-12-30/_a=1.csv",
        "2025-12-30/.a",
        "2025-12-30//a",
    ]
    ignored += [
        "2025-12-30/z/",
        "2025-12-30_old/a",
        "2025-02-30/a",
        "2025-1-1/a",
        "20251230/a",
    ]
    bodies |= dict.fromkeys(
        [*ignored, "2025-12-30", "x/2025-12-30/a", "/2025-12-30/a"], "a\n1\n"
    )
    return [
        {"file_key": key, "modified_at": _random_mtime(rng), "body": body}
        for key, body in bodies.items()
    ]


def _random_mtime(rng: random.Random) -> datetime:
    """Return a random modification time, limited to the millisecond precision of file systems."""
    delay = timedelta(
        minutes=rng.choice([0, 15, 30]), milliseconds=rng.choice([0, 0, 1])
    )
    return _random_timestamp(rng, FEED_DAYS).replace(microsecond=0) + delay


def _generate_events(rng: random.Random) -> list[dict]:
    return [
        {
            "event_id": rng.randrange(100),
            "ts": _randomly_nullify(
                rng,
                _random_timestamp(rng, ["2024-03-10", "2024-11-03"]).replace(
                    tzinfo=None
                ),
            ),
            "user_id": _randomly_nullify(rng, rng.choice([1, -(2**63)])),
            "event_type": rng.choice(STATUSES),
            "value": rng.choice(
                [None, 0.1, -1e300, 5e-324, float("nan"), float("inf"), 3.0]
            ),
            "props": rng.choice(REMARKS),
        }
        for _ in range(200)
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write every table as ``<name>.parquet``."""
    rng = random.Random(seed)
    flights = _generate_flights(rng)
    tables = {
        "flights": flights,
        "flight_updates": _generate_updates(rng, flights),
        "airports": _generate_airports(rng),
        "schedule_runs": _generate_job_runs(rng),
        "feed_files": _generate_feed_files(rng),
        "events": _generate_events(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        fields = [
            f.with_type(pa.int32()) if f.name == "delay_minutes" else f
            for f in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), output_dir / f"{name}.parquet")
