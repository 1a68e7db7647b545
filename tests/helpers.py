"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flightloom.operators.relational import small_frame

FLIGHT_SCHEMA = "departure_time timestamp, departure_airport string, status string"
AIRPORT_SCHEMA = "type string, name string, iso_region string, iata_code string"
UPDATE_SCHEMA = (
    "update_id bigint, flight_id bigint, changed_at timestamp, is_deleted boolean, "
    "departure_time timestamp, departure_airport string, status string, delay_minutes int"
)

create_df = small_frame


def at(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def to_normalized_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return row tuples in order, with UTC timestamps and floats to nine significant digits."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [column.to_pylist() for column in table.columns]
    return [
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*columns)
    ]


def assert_rows_equal(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order but counting duplicates."""
    actual_counts = Counter(to_normalized_tuples(actual_df))
    expected_counts = Counter(expected)
    extra = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert not extra and not missing, f"unexpected rows {extra}, missing rows {missing}"


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the columns and rows match a DuckDB query result, which must be non-empty."""
    expected = run_sql(sql, data_dir)
    assert expected.num_rows > 0
    assert actual_df.columns == expected.column_names
    assert_rows_equal(actual_df, to_normalized_tuples(expected))


def read_table_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Load an entire table into memory, for computing expected results by brute force."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def write_feed(root: Path, files: Mapping[str, str | bytes]) -> str:
    """Write ``files``, keyed by relative path, under ``root`` and return the root path."""
    for key, content in files.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def get_file_mtimes(root: str | Path) -> dict[str, int]:
    """Return the modification time of each non-hidden file under ``root``, by relative path."""
    paths = (path for path in Path(root).rglob("[!._]*") if path.is_file())
    return {
        path.relative_to(root).as_posix(): path.stat().st_mtime_ns for path in paths
    }


def find_changed_dirs(before: Mapping[str, int], root: str | Path) -> set[str]:
    """Return directories with files added, removed or changed since a `get_file_mtimes` call."""
    return {
        key.rpartition("/")[0]
        for key, _ in before.items() ^ get_file_mtimes(root).items()
    }


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    df.explain("formatted")
    return capsys.readouterr().out
