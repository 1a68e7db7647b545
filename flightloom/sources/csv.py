"""Read large CSV files that share a known schema, such as our own exports.

Spark's CSV reader parses incrementally, so files can be any size. For files with inconsistent
or untrusted headers, see `flightloom.sources.records`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightloom.functions.values import present
from flightloom.operators.relational import named
from flightloom.storage import escape_glob

# Reader and writer options that round-trip any string or timestamp losslessly.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "escape": '"',
    # The default is NUL, which would drop any NUL character adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def nullify_tokens(df: DataFrame) -> DataFrame:
    """Replace empty strings and null tokens such as ``NA`` with null in all string columns."""
    return df.select(
        *(
            present(named(name)).alias(name) if dtype == "string" else named(name)
            for name, dtype in df.dtypes
        )
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file or directory, failing if a header or value does not match ``schema``."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS)
    return nullify_tokens(reader.csv(escape_glob(path)))
