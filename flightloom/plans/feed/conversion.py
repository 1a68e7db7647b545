"""Convert parsed files to typed columns when the schema is not known in advance.

A day's column types depend on all of its files. Each file is therefore parsed once into
*profiled* splits, which hold its records along with its inferred types. A day's schema is derived
from those types alone, and days with the same schema are converted together.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import chain, count, filterfalse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from flightloom.errors import MalformedFileError, NoDataFilesError
from flightloom.functions.values import parse_as, widest_type
from flightloom.operators.relational import to_struct_type, union_all
from flightloom.plans.feed.reports import DayReport, assess_days, preview_records
from flightloom.plans.feed.schemas import infer_column_types
from flightloom.session import (
    has_case_collision,
    case_sensitive,
    run_concurrently,
    use_performance_settings,
)
from flightloom.sinks.day_table import DayTable
from flightloom.sinks.named_files import write_named_files
from flightloom.sources.records import align_records, get_aligned_value
from flightloom.storage import materialize

PROFILED_SCHEMA = (
    "ds date, file_key string, fault string, record_count bigint, records_before bigint, "
    "header array<string>, own_types array<string>, opening array<array<string>>, "
    "records array<array<string>>"
)

_DAY, _ORDER = "_feed_day", "_feed_order"
_FEED_NAME = "feed_name"

_TYPES = {
    data_type.simpleString(): data_type
    for data_type in (LongType(), DoubleType(), BooleanType(), StringType())
}


def profile_pieces(parsed_df: DataFrame) -> DataFrame:
    """Add inferred types and a record preview to parsed files or splits, in `PROFILED_SCHEMA`."""
    profiled_df = parsed_df.withColumns(
        {"own_types": infer_column_types(), "opening": preview_records()}
    )
    return profiled_df.select(to_struct_type(PROFILED_SCHEMA).names)


def get_header_name(field: StructField) -> str:
    """Return the original header name of a column from `select_with_feed_columns`."""
    return field.metadata.get(_FEED_NAME, field.name)


def select_with_feed_columns(
    df: DataFrame, job_columns: Mapping[str, Column], feed_columns: Mapping[str, Column]
) -> DataFrame:
    """Select ``job_columns`` followed by ``feed_columns``.

    A feed column whose name collides with a job column gets a numeric suffix, like a duplicate
    header name.
    """
    names = list(feed_columns)
    columns = list(feed_columns.values())
    for name in job_columns.keys() & feed_columns.keys():
        index = names.index(name)
        names[index] = next(
            f"{name}.{n}" for n in count(1) if f"{name}.{n}" not in feed_columns
        )
        columns[index] = columns[index].alias(names[index], metadata={_FEED_NAME: name})
    return df.select(*job_columns.values(), *columns).toDF(*job_columns, *names)


@dataclass(frozen=True)
class _Layout:
    """A group of days that share the same merged schema."""

    columns: StructType
    declared: Collection[str]
    days: Sequence[date]

    def _value(self, index: int, field: StructField) -> Column:
        """Parse a declared column, or cast an inferred one, whose type already fits every value."""
        if field.name in self.declared:
            return parse_as(get_aligned_value(index), field.dataType, infinities=True)
        return F.expr(
            f"try_cast(get(texts, {index}) AS {field.dataType.simpleString()})"
        )

    def convert(
        self, splits_df: DataFrame, job_columns: Mapping[str, Column]
    ) -> DataFrame:
        """Return the typed records for these days, with ``job_columns`` first."""
        feed_columns = {
            field.name: self._value(i, field) for i, field in enumerate(self.columns)
        }
        records_df = align_records(
            splits_df.where(F.col("ds").isin(self.days)), self.columns.names
        )
        return select_with_feed_columns(records_df, job_columns, feed_columns)


def _find_layouts(
    splits_df: DataFrame, declared_schema: StructType | str | None
) -> list[_Layout]:
    """Group days by merged schema, excluding days with a malformed file."""
    header_cells = F.posexplode_outer(F.arrays_zip("header", "own_types")).alias(
        "place", "cell"
    )
    columns_df = (
        splits_df.select("ds", "file_key", header_cells)
        .groupBy("ds", F.col("cell.header").alias("name"))
        .agg(
            F.min(F.struct("file_key", "place")).alias("first"),
            widest_type(F.col("cell.own_types")).alias("kind"),
        )
    )
    ordered_columns = F.sort_array(
        F.collect_list(F.struct("first", "name", "kind"))
    ).alias("columns")
    # A day's malformed files fall into the group with a null column name.
    days_df = columns_df.groupBy("ds").agg(
        ordered_columns, F.every(F.isnotnull("name")).alias("sound")
    )
    layouts_df = (
        days_df.where("sound")
        .groupBy("columns.name", "columns.kind")
        .agg(F.collect_list("ds"))
    )

    declared_types = {
        field.name: field.dataType
        for field in to_struct_type(declared_schema or StructType())
    }

    def build_field(name: str, type_name: str) -> StructField:
        return StructField(name, declared_types.get(name, _TYPES[type_name]))

    layouts = [
        _Layout(
            StructType(list(map(build_field, names, type_names))),
            declared_types,
            sorted(days),
        )
        for names, type_names, days in layouts_df.collect()
    ]
    return sorted(layouts, key=lambda layout: layout.days)


def to_typed_records(
    parsed_df: DataFrame, declared_schema: StructType | str | None = None
) -> DataFrame:
    """Return all records with ``ds`` and the source columns, aligned by name.

    Column types come from ``declared_schema`` where given and are inferred otherwise. Raises
    `MalformedFileError` if a file is malformed and `NoDataFilesError` if there are no files.
    """
    splits_df = materialize(profile_pieces(parsed_df))
    malformed_df = splits_df.where(F.isnotnull("fault")).select("file_key", "fault")
    if first_malformed := malformed_df.orderBy("file_key").first():
        raise MalformedFileError(f"{first_malformed.file_key}: {first_malformed.fault}")
    layouts = _find_layouts(splits_df, declared_schema)
    if not layouts:
        raise NoDataFilesError("there is no data file to read")
    return union_all(
        [layout.convert(splits_df, {"ds": F.col("ds")}) for layout in layouts]
    )


def _write_days(
    splits_df: DataFrame,
    declared_schema: StructType | str | None,
    job_columns: Mapping[str, Column],
    write: Callable[[DataFrame, Sequence[DayReport]], None],
) -> list[DayReport]:
    """Call ``write`` with each layout's records and day reports. Return a report for every day."""
    spark = splits_df.sparkSession

    def write_layout(layout: _Layout) -> list[DayReport]:
        reports = [
            replace(reports_by_day[day], columns=layout.columns.names)
            for day in layout.days
        ]
        write(layout.convert(splits_df, job_columns), reports)
        return reports

    def needs_case_sensitivity(layout: _Layout) -> bool:
        return has_case_collision({*job_columns, *layout.columns.names})

    with use_performance_settings(spark):
        steps = lambda: assess_days(splits_df), lambda: _find_layouts(
            splits_df, declared_schema
        )
        initial_reports, layouts = run_concurrently(spark, lambda step: step(), steps)
        reports_by_day = {report.day: report for report in initial_reports}
        written_reports = run_concurrently(
            spark, write_layout, filterfalse(needs_case_sensitivity, layouts)
        )
        # Case sensitivity is a session-wide setting, so these layouts must be written serially.
        for layout in filter(needs_case_sensitivity, layouts):
            with case_sensitive(spark):
                written_reports.append(write_layout(layout))
    return [
        *(report for report in initial_reports if not report.is_written),
        *chain(*written_reports),
    ]


def write_day_folders(
    splits_df: DataFrame, root: str, declared_schema: StructType | str | None = None
) -> list[DayReport]:
    """Overwrite ``<root>/ds=<day>`` with the typed records of each day with no malformed file.

    Records are typed as in `to_typed_records`. The profiled ``splits_df`` is read several times, so
    it should be materialized or cached. A day with header-only files keeps its schema.
    """
    table = DayTable(splits_df.sparkSession, root, "ds")

    def write(records_df: DataFrame, reports: Sequence[DayReport]) -> None:
        table.replace(records_df)
        if empty_days := [report.day for report in reports if not report.record_count]:
            table.empty(empty_days, records_df.schema)

    return _write_days(splits_df, declared_schema, {"ds": F.col("ds")}, write)


def write_day_files(
    splits_df: DataFrame, root: str, output_keys: Mapping[date, str]
) -> list[DayReport]:
    """Like `write_day_folders`, but write each day's single source file to its output key."""
    job_columns = {_DAY: F.col("ds"), _ORDER: F.col("record_no")}

    def write(records_df: DataFrame, reports: Sequence[DayReport]) -> None:
        targets = {report.day: output_keys[report.day] for report in reports}
        write_named_files(
            records_df, root, targets, _DAY, sort_keys=[_ORDER], omit=[_ORDER]
        )

    return _write_days(splits_df, None, job_columns, write)
