"""Equi-joins that handle skewed join keys by broadcasting or salting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from flightloom.operators.relational import named
from flightloom.operators.skew import find_hot_keys, is_hot_key
from flightloom.session import parse_byte_size, shuffle_partitions

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"

_SALT = "_salt"

# Salts are hash-partitioned, so one salt per task would overload some tasks and leave others idle.
_SALTS_PER_TASK = 8


def equi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner or left-sided join on shared keys, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in join_keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys in ``left_df`` to spread them across tasks.

    Only right-side rows with hot keys are replicated. The salt hashes the row and its input
    partition ID, so it also spreads duplicate rows from different partitions and is deterministic
    across task retries.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    hot_keys = find_hot_keys(left_df, join_keys)
    if not hot_keys:
        return equi_join(left_df, right_df, join_keys, how, match_nulls)

    salt_count = _SALTS_PER_TASK * shuffle_partitions(left_df.sparkSession)
    atomic_cols = [
        named(field.name)
        for field in left_df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    hash_bucket = F.pmod(F.hash(F.spark_partition_id(), *atomic_cols), salt_count)
    salt = F.when(is_hot_key(join_keys, hot_keys), hash_bucket).otherwise(0)
    right_keys = [
        F.col(key).try_cast(left_df.schema[key].dataType) for key in join_keys
    ]
    max_salt = F.when(is_hot_key(right_keys, hot_keys), salt_count - 1).otherwise(0)
    replicated_df = right_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), max_salt))
    )
    salted_df = left_df.withColumn(_SALT, salt)
    return equi_join(
        salted_df, replicated_df, [*join_keys, _SALT], how, match_nulls
    ).drop(_SALT)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: a fixed-width slot plus any variable-length data."""
    slot_bytes = F.lit(8)
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return slot_bytes + F.zeroifnull(F.octet_length(value.cast("string")))
    return slot_bytes


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame fits within Spark's broadcast threshold.

    Scans the data instead of relying on Spark's size estimate.
    """
    threshold = parse_byte_size(df.sparkSession.conf.get(BROADCAST_SETTING))
    row = F.struct(*map(named, df.columns))
    return (
        threshold >= 0
        and (df.agg(F.sum(_estimate_bytes(row, df.schema))).first()[0] or 0)
        <= threshold
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join facts to a lookup table, using a broadcast join if it fits and a salted join if not."""
    if fits_broadcast(lookup_df):
        return equi_join(fact_df, F.broadcast(lookup_df), join_keys, how, match_nulls)
    return salted_join(fact_df, lookup_df, join_keys, how, match_nulls)


def join_dimension(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    left_on: str,
    right_on: str,
    suffixes: tuple[str, str] = ("_left", "_right"),
    match_nulls: bool = True,
) -> DataFrame:
    """Inner join facts to a dimension table, adding every dimension column except its join key.

    Unmatched facts are dropped and duplicate dimension keys fan out. As in a pandas merge, null
    keys match unless ``match_nulls`` is False, and overlapping column names get ``suffixes``.
    """
    overlapping_cols = set(fact_df.columns) & (set(dimension_df.columns) - {right_on})
    left_renames = {name: name + suffixes[0] for name in overlapping_cols}
    right_renames = {name: name + suffixes[1] for name in overlapping_cols}
    join_key = left_renames.get(left_on, left_on)
    return lookup_join(
        fact_df.withColumnsRenamed(left_renames),
        dimension_df.withColumnsRenamed(right_renames).withColumnRenamed(
            right_on, join_key
        ),
        [join_key],
        match_nulls=match_nulls,
    )
