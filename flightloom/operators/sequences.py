"""Window functions that handle skewed partition keys.

A standard window shuffles all rows for a key to one task. `Sequences` does the same for
non-skewed keys, but range-partitions each hot key into consecutive slices. The window function
is evaluated per slice, then combined with a value carried over from the other slices: an
adjacent row's value or a running aggregate.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightloom.operators.joins import equi_join
from flightloom.operators.skew import find_hot_keys, is_hot_key
from flightloom.session import shuffle_partitions
from flightloom.storage import materialize

_SLICE = "_slice"
_UNSLICED_ID = -1


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into steps so it can be evaluated across slices."""

    within: Callable[[WindowSpec], Column]
    """Compute the partial result within a single slice."""

    summary: Callable[[Column], Column]
    """Aggregate a slice into a summary for the other slices, given each row's sort key."""

    inherited: Callable[[Column, WindowSpec], Column]
    """Compute a slice's carry-over value from the summaries of the key's other slices."""

    combined: Callable[[Column, Column, WindowSpec], Column]
    """Combine the partial result and the carry-over value into the final result."""


def _offset_function(
    value: Column, offset_fn: Callable[..., Column], boundary_fn: Callable[..., Column]
) -> SlicedWindowFunction:
    def combine(partial: Column, carry: Column, window: WindowSpec) -> Column:
        has_neighbour = offset_fn(F.lit(True)).over(window)
        return F.when(has_neighbour, partial).otherwise(carry)

    return SlicedWindowFunction(
        within=lambda window: offset_fn(value).over(window),
        summary=lambda sort_key: boundary_fn(value, sort_key),
        inherited=lambda summary, summary_window: offset_fn(summary).over(
            summary_window
        ),
        combined=combine,
    )


def _cumulative_function(
    value: Column, agg_fn: Callable[..., Column], merge_fn: Callable[..., Column]
) -> SlicedWindowFunction:
    frame_start = Window.unboundedPreceding
    return SlicedWindowFunction(
        within=lambda window: agg_fn(value).over(window.rowsBetween(frame_start, 0)),
        summary=lambda sort_key: agg_fn(value),
        inherited=lambda summary, summary_window: agg_fn(summary).over(
            summary_window.rowsBetween(frame_start, -1)
        ),
        combined=lambda partial, carry, window: merge_fn(partial, carry),
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Return the previous row's value, or null for a key's first row."""
    return _offset_function(value, F.lag, F.max_by)


def lead(value: Column) -> SlicedWindowFunction:
    """Return the next row's value, or null for a key's last row."""
    return _offset_function(value, F.lead, F.min_by)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Return the sum of non-null values up to and including the current row."""
    return _cumulative_function(
        value, F.sum, lambda partial, carry: F.coalesce(partial + carry, partial, carry)
    )


def running_max(value: Column) -> SlicedWindowFunction:
    """Return the maximum non-null value up to and including the current row."""
    return _cumulative_function(value, F.max, F.greatest)


def running_min(value: Column) -> SlicedWindowFunction:
    """Return the minimum non-null value up to and including the current row."""
    return _cumulative_function(value, F.min, F.least)


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by key and ordered for windowing. The order must be unique within a key."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> "Sequences":
        """Build sequences from a DataFrame, range-partitioning any hot keys into slices.

        ``prepare`` may first deduplicate or aggregate the rows within each key. If there are no
        hot keys, that step and the window functions share a single shuffle.
        """
        hot_keys = find_hot_keys(df, keys)
        if not hot_keys:
            return cls(prepare(df.repartition(*keys)), keys, order)
        df = prepare(df)
        is_hot = is_hot_key(keys, hot_keys)
        slice_count = shuffle_partitions(df.sparkSession)
        skewed_df = df.where(is_hot).repartitionByRange(slice_count, *keys, *order)
        # Materialize the slices because range partition boundaries can change between evaluations.
        sliced_df = materialize(skewed_df.withColumn(_SLICE, F.spark_partition_id()))
        non_skewed_df = df.where(~is_hot).withColumn(_SLICE, F.lit(_UNSLICED_ID))
        return cls(non_skewed_df.unionByName(sliced_df), keys, order)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all window columns added so far."""
        return self._rows.drop(_SLICE)

    def add(self, **window_fns: SlicedWindowFunction) -> "Sequences":
        """Add one column per window function. Later calls may reference these columns."""
        if _SLICE in self._rows.columns:
            return replace(self, _rows=self._across_slices(window_fns))
        window = Window.partitionBy(*self._keys).orderBy(*self._order)
        columns = {name: fn.within(window) for name, fn in window_fns.items()}
        return replace(self, _rows=self._rows.withColumns(columns))

    def _across_slices(self, window_fns: dict[str, SlicedWindowFunction]) -> DataFrame:
        slice_keys = [*self._keys, _SLICE]
        sort_key = F.struct(*self._order)
        summary_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        carry_cols = [
            fn.inherited(F.col(name), summary_window).alias(name)
            for name, fn in window_fns.items()
        ]
        carry_df = (
            self._rows.where(F.col(_SLICE) != _UNSLICED_ID)
            .groupBy(*slice_keys)
            .agg(*(fn.summary(sort_key).alias(name) for name, fn in window_fns.items()))
            .select(*slice_keys, F.struct(*carry_cols).alias("_inherited"))
        )
        # Safe to broadcast: one row per (hot key, slice), under twice the shuffle partition count.
        joined_df = equi_join(
            self._rows, F.broadcast(carry_df), slice_keys, "left", match_nulls=True
        )
        window = Window.partitionBy(*slice_keys).orderBy(*self._order)
        columns = {
            name: fn.combined(fn.within(window), F.col("_inherited")[name], window)
            for name, fn in window_fns.items()
        }
        return joined_df.withColumns(columns).drop("_inherited")
