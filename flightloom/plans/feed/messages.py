"""Standard flight feed columns and a raw record schema that also preserves extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.values import present
from flightloom.sources.records import align_records, get_aligned_value

USUAL_COLUMNS = (
    "message_id",
    "reported_at",
    "flight_number",
    "departure_time",
    "departure_airport",
    "arrival_airport",
    "status",
    "delay_minutes",
    "load_factor",
    "charter",
    "gate",
    "remark",
)

RAW_SCHEMA = ", ".join(
    [
        "file_key string, record_no bigint, ds date, modified_at timestamp",
        *(f"{name} string" for name in USUAL_COLUMNS),
        "extra_fields map<string, string>",
    ]
)


def raw_records(parsed: DataFrame) -> DataFrame:
    """Return all records from valid files in `RAW_SCHEMA`: source metadata and string fields.

    Non-standard columns go into the ``extra_fields`` map, so the schema is the same for every
    day and does not have to be inferred by scanning the headers.
    """
    standard_columns = F.lit(list(USUAL_COLUMNS))
    indexed_header = F.transform(
        "header", lambda name, index: F.struct(name.alias("name"), index.alias("place"))
    )
    extra_columns = F.filter(
        indexed_header,
        lambda column: ~F.array_contains(standard_columns, column["name"]),
    )
    records = align_records(
        parsed.withColumn("extras", F.map_from_entries(extra_columns)), USUAL_COLUMNS
    )
    extra_fields = F.transform_values(
        "extras", lambda name, index: present(F.get("fields", index))
    )
    return records.select(
        "file_key",
        "record_no",
        "ds",
        "modified_at",
        *(
            get_aligned_value(index).alias(name)
            for index, name in enumerate(USUAL_COLUMNS)
        ),
        extra_fields.alias("extra_fields"),
    )


def extra_count() -> Column:
    """Count the non-null values in a raw record's ``extra_fields``."""
    return F.size(F.array_compact(F.map_values("extra_fields")))
