"""Parse records from CSV files that each have their own header.

Spark's CSV reader applies one header to all files by position, and it cannot detect a malformed
file without failing the job. Instead, files are read whole and parsed with Spark's string
functions: `parse_files` validates each file and extracts its header, and `align_records` or
`explode_cells` convert it to rows. A single scan handles any number of different headers without
a shuffle.

CSV dialect: comma-delimited, with any line ending. Empty lines and a leading byte order mark are
skipped. Quoted fields may contain commas, line breaks and doubled quotes. Nothing is trimmed.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.functions.values import parse_as, present

NOT_UTF8 = "not UTF-8 text"
NO_HEADER = "no header"
BAD_QUOTES = "a quoted field is unclosed or followed by text"
LONG_RECORD = "a record has more fields than the header"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# These patterns never backtrack, so they run in linear time and constant stack space.
_QUOTED = r'(?:"(?>[^"]*)")++'
_FIELD = rf'(?>{_QUOTED}|(?!")[^,]*)'
_FIELD_START = r"(?<![^,\r\n])"
_ROW = rf'(?:(?>[^"\r\n]+)|{_FIELD_START}(?:"(?>[^"]*)(?:"|\z))++|")++'
_ALL_QUOTES_CLOSED = (
    rf'\A(?:(?>[^"]+)|{_FIELD_START}{_QUOTED}(?!")|(?!{_FIELD_START})")*+\z'
)
_WELL_FORMED_ROW = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(row: Column) -> Column:
    """Split a row into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(row, F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )
    simple_split = F.when(~row.contains('"'), F.split(row, ","))
    return simple_split.when(
        row.rlike(_WELL_FORMED_ROW), F.transform(raw_fields, _unquote)
    )


def _deduplicate_name(name: Column, seen: Column) -> Column:
    """Return ``name``, or the first unused of ``name.1``, ``name.2``... if it is in ``seen``."""
    suffixed = F.transform(
        F.sequence(F.lit(1), F.size(seen)), lambda n: F.concat_ws(".", name, n)
    )
    return F.when(
        F.array_contains(seen, name), F.array_except(suffixed, seen)[0]
    ).otherwise(name)


def _normalize_column_names(header: Column) -> Column:
    """Replace empty column names with positional ones and add numeric suffixes to duplicates."""
    filled_names = F.transform(
        header,
        lambda name, index: F.when(name != "", name).otherwise(
            F.concat_ws(" ", F.lit("Unnamed:"), index)
        ),
    )
    unique_names = F.aggregate(
        filled_names,
        F.array().cast("array<string>"),
        lambda acc, name: F.array_append(acc, _deduplicate_name(name, acc)),
    )
    is_normalized = F.size(F.array_except(header, F.array(F.lit("")))) == F.size(header)
    return F.when(is_normalized, header).otherwise(unique_names)


def extract_first_row(text: Column) -> Column:
    """Return the raw first row, or an empty string. An unclosed quote consumes the remainder."""
    return F.regexp_extract(text, _ROW, 0)


def ends_in_quotes(text: Column) -> Column:
    """Check whether ``text`` ends inside a quoted field. It must start at a row boundary."""
    return ~text.rlike(_ALL_QUOTES_CLOSED)


@cache
def _build_parsing_steps() -> list[dict[str, Column]]:
    """Build the columns that `parse_files` adds, in order. Cached because building is slow."""
    body, rows = F.col("body"), F.col("rows")
    text = F.when(body.startswith(BYTE_ORDER_MARK), F.substr(body, F.lit(2))).otherwise(
        body
    )
    parsed_rows = F.transform(F.regexp_extract_all(text, F.lit(_ROW), 0), _split_fields)
    raw_header = F.get(rows, 0)
    parse_error = (
        F.when(rows.isNull(), NOT_UTF8)
        .when(F.size(rows) == 0, NO_HEADER)
        .when(F.exists(rows, F.isnull), BAD_QUOTES)
        .when(F.array_max(F.transform(rows, F.size)) > F.size(raw_header), LONG_RECORD)
    )
    is_valid = F.col("fault").isNull()
    output_columns = {
        "header": F.when(is_valid, _normalize_column_names(raw_header)),
        "records": F.when(is_valid, F.slice(rows, 2, F.size(rows))),
        "record_count": F.when(is_valid, F.size(rows) - 1).cast("bigint"),
        "records_before": F.lit(0).cast("bigint"),
    }
    return [
        {"rows": F.when(F.is_valid_utf8(body), parsed_rows)},
        {"fault": parse_error},
        output_columns,
    ]


def parse_files(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``body`` with its parsed contents.

    ``fault`` holds the parse error, or null for a valid file. Only valid files have a ``header``
    of unique column names, ``records`` with the fields of each data row, and a ``record_count``.
    ``records_before`` is the record offset of a split within a large file and is always 0 here.
    """
    for columns in _build_parsing_steps():
        files_df = files_df.withColumns(columns)
    return files_df.drop("body", "rows")


def explode_records(parsed_df: DataFrame, keep_files: bool = False) -> DataFrame:
    """Return one row per record, with its file's columns, a 1-based ``record_no`` and ``fields``.

    With ``keep_files``, a malformed or header-only file produces one row in which both are null.
    """
    # An inner explode would make Spark infer a filter that parses every file a second time.
    records_df = parsed_df.select(
        "*", F.posexplode_outer("records").alias("place", "fields")
    )
    if not keep_files:
        records_df = records_df.where(F.isnotnull("place"))
    record_no = F.col("records_before") + F.col("place") + 1
    return records_df.withColumn("record_no", record_no).drop(
        "records", "records_before", "place"
    )


def align_records(
    parsed_df: DataFrame, names: Sequence[str], keep_files: bool = False
) -> DataFrame:
    """Apply `explode_records` and add ``texts``: the named columns' values, null where missing."""
    indices = F.transform(
        F.lit(list(names)), lambda name: F.array_position("header", name) - 1
    )
    records_df = explode_records(
        parsed_df.withColumn("places", indices.cast("array<int>")), keep_files
    )
    # One expression per column would make the generated loop too large for the JIT compiler.
    values = F.transform("places", lambda index: present(F.get("fields", index)))
    return records_df.withColumn("texts", values).drop("places")


def get_aligned_value(index: int) -> Column:
    """Return the value at column ``index`` of the `align_records` output, or null if missing."""
    return F.get("texts", index)


def cast_aligned_fields(schema: StructType) -> list[Column]:
    """Return typed columns for rows that `align_records` aligned to the names in ``schema``."""
    return [
        parse_as(get_aligned_value(index), field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    ]


def explode_cells(records_df: DataFrame) -> DataFrame:
    """Unpivot records to one row per cell, with ``column_no``, ``column_name`` and ``value``.

    A header-only file retained by `explode_records` produces its columns with null values. A
    malformed file produces a single row with a null column.
    """
    fields = F.coalesce("fields", F.array()).alias("fields")
    cells_df = records_df.select(
        "*", F.posexplode_outer(F.arrays_zip("header", fields)).alias("place", "cell")
    )
    return cells_df.withColumns(
        {
            "column_no": F.col("place") + 1,
            "column_name": F.col("cell.header"),
            "value": present(F.col("cell.fields")),
        }
    ).drop("header", "fields", "place", "cell")
