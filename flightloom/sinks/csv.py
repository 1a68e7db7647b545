"""CSV serialization that preserves values on a round trip."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.values import present
from flightloom.sources.csv import CSV_OPTIONS
from flightloom.sources.records import BYTE_ORDER_MARK


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write CSV to a new directory, with a header in each file and no index column."""
    df.write.options(**CSV_OPTIONS).csv(output_dir)


def _format_field(value: Column) -> Column:
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(value, quote, F.lit('""')), quote)
    needs_quotes = value.rlike(rf'[",\r\n{BYTE_ORDER_MARK}]')
    return F.when(needs_quotes, quoted).otherwise(F.coalesce(value, F.lit("")))


def _format_line(values: Column) -> Column:
    """Format a CSV line. A single missing value becomes ``""``, as readers skip empty lines."""
    return F.regexp_replace(
        F.array_join(F.transform(values, _format_field), ","), r"\A\z", '""'
    )


def csv_text(
    header: Column, records: Column, with_header: Column | bool = True
) -> Column:
    """Serialize a parsed file to CSV with LF line endings.

    Short records are padded, and missing values are written as empty fields.
    """
    padded_records = F.zip_with(
        records,
        F.array_repeat(header, F.size(records)),
        lambda fields, names: F.zip_with(
            fields, names, lambda text, name: present(text)
        ),
    )
    header_rows = F.array_repeat(header, F.lit(with_header).cast("int"))
    return F.array_join(
        F.transform(F.concat(header_rows, padded_records), _format_line), "\n"
    )
