"""Match renamed or unnamed feed columns to known columns by their values.

Three features are extracted from each value, and each known column is profiled by its feature
frequencies:

* the character *pattern*, such as ``A9`` for a flight number or ``9.9`` for a load factor;
* the *value* itself, which distinguishes a status from any other word;
* the value *in context*, paired with the record's flight number, which distinguishes the
  departure airport from the arrival airport.

An unknown column scores high against a known one if their pattern distributions are similar and
its values occur in the known column as often as that column's own values recur across days. IDs
and timestamps, which never recur, are thus scored by pattern alone, while codes must also match
known values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.operators.joins import lookup_join
from flightloom.plans.feed.messages import USUAL_COLUMNS
from flightloom.session import use_performance_settings
from flightloom.sources.records import align_records, get_aligned_value, explode_cells
from flightloom.storage import materialize

MIN_SCORE = 0.5

_UNKNOWN_COLUMN_KEYS = ["layout", "column_no", "column_name"]
_SHAPE, _VALUE, _IN_CONTEXT = range(3)


def _value_pattern(value: Column) -> Column:
    """Replace each run of uppercase letters, other letters or digits with ``A``, ``a`` or ``9``."""
    for regex, symbol in (
        (r"\p{Lu}+", "A"),
        (r"[\p{L}&&\P{Lu}]+", "a"),
        (r"[0-9]+", "9"),
    ):
        value = F.regexp_replace(value, regex, symbol)
    return value


def _count_column_features(
    parsed_df: DataFrame, known_columns: Sequence[str], context_column: str
) -> DataFrame:
    """Count each feature per known column, and per header layout and unknown column."""
    has_unknown = F.size(F.array_except("header", F.lit(list(known_columns)))) > 0
    files_df = parsed_df.withColumn("layout", F.when(has_unknown, F.to_json("header")))
    # Only known columns missing from such a header can match, and there are rarely more than a few.
    missing_columns = F.when(
        has_unknown, F.array_except(F.lit(list(known_columns)), "header")
    )
    candidates = parsed_df.select(F.explode_outer(missing_columns)).distinct().collect()
    is_unknown = ~F.col("column_name").isin(*known_columns)
    cells_df = (
        explode_cells(align_records(files_df, [context_column], keep_files=True))
        .where(
            is_unknown
            | F.col("column_name").isin([name for (name,) in candidates if name])
        )
        .withColumns(
            {name: F.when(is_unknown, F.col(name)) for name in ("layout", "column_no")}
        )
    )
    value = F.col("value")
    context_value = get_aligned_value(0)
    context_hash = F.when(context_value.isNotNull(), F.xxhash64(context_value, value))
    features = F.array(
        F.xxhash64(_value_pattern(value)), F.xxhash64(value), context_hash
    )
    exploded_features = F.posexplode_outer(F.when(value.isNotNull(), features)).alias(
        "view", "feature"
    )
    return (
        cells_df.select(*_UNKNOWN_COLUMN_KEYS, "ds", exploded_features)
        .groupBy(*_UNKNOWN_COLUMN_KEYS, "view", "feature")
        .agg(
            F.count("feature").alias("hits"),
            (F.min("ds") < F.max("ds")).alias("recurs"),
        )
    )


def _sum_per_feature(value: Column) -> Column:
    """Return an aggregate expression that sums ``value`` for each of the three feature types."""
    feature_types = (_SHAPE, _VALUE, _IN_CONTEXT)
    return F.array(
        *(
            F.sum(F.when(F.col("view") == feature_type, value).otherwise(0))
            for feature_type in feature_types
        )
    )


def _score_candidates(
    unknown_df: DataFrame, known_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Score each unknown column against the known columns missing from its header."""
    hits = F.col("hits")
    known_totals_df = known_df.groupBy("candidate").agg(
        _sum_per_feature(F.col("known_hits")).alias("known_total"),
        _sum_per_feature(
            F.when(F.col("recurs"), F.col("known_hits")).otherwise(0)
        ).alias("recurring"),
    )
    # Join fan-out is bounded: even a frequent feature matches at most one row per known column.
    overlaps_df = (
        unknown_df.join(known_df, ["view", "feature"])
        .groupBy(*_UNKNOWN_COLUMN_KEYS, "candidate")
        .agg(
            _sum_per_feature(hits).alias("familiar"),
            _sum_per_feature(F.sqrt(hits) * F.sqrt("known_hits"))[_SHAPE].alias(
                "overlap"
            ),
        )
        .where(
            ~F.array_contains(
                F.from_json("layout", "array<string>"), F.col("candidate")
            )
        )
    )

    def compute_ratio(numerator: str, denominator: str, feature_type: int) -> Column:
        return F.try_divide(
            F.get(numerator, feature_type), F.get(denominator, feature_type)
        )

    match_rates = [
        compute_ratio("familiar", "total", feature_type)
        for feature_type in (_VALUE, _IN_CONTEXT)
    ]
    expected_rates = [
        compute_ratio("recurring", "known_total", feature_type)
        for feature_type in (_VALUE, _IN_CONTEXT)
    ]
    penalty = F.greatest(
        F.lit(0.0),
        *(expected - actual for expected, actual in zip(expected_rates, match_rates)),
    )
    # The Bhattacharyya coefficient of the two pattern distributions.
    similarity = (
        F.col("overlap")
        / F.sqrt(F.get("total", _SHAPE))
        / F.sqrt(F.get("known_total", _SHAPE))
    )
    return (
        overlaps_df.join(totals_df, _UNKNOWN_COLUMN_KEYS)
        .join(known_totals_df, "candidate")
        .select(
            *_UNKNOWN_COLUMN_KEYS,
            "candidate",
            F.round(similarity * (1 - penalty), 6).alias("score"),
            (match_rates[0] + F.coalesce(match_rates[1], F.lit(0.0))).alias("evidence"),
        )
    )


def match_columns(
    parsed_df: DataFrame,
    known_columns: Sequence[str] = USUAL_COLUMNS,
    context_column: str = "flight_number",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Match each unknown column in each header layout to a known column, where possible.

    Returns one row per ``layout`` (the header as JSON) and unknown column. ``matched_column``
    and ``score`` (from ``min_score`` to 1) are null for a new column with no match. A known
    column can only match in a header that lacks it, and to at most one of that header's columns.
    """
    with use_performance_settings(parsed_df.sparkSession):
        counts_df = materialize(
            _count_column_features(parsed_df, known_columns, context_column)
        )
    unknown_df = counts_df.where(F.isnotnull("layout")).drop("recurs")
    known_df = counts_df.where(F.isnull("layout")).select(
        F.col("column_name").alias("candidate"),
        "view",
        "feature",
        F.col("hits").alias("known_hits"),
        "recurs",
    )
    totals_df = unknown_df.groupBy(*_UNKNOWN_COLUMN_KEYS).agg(
        _sum_per_feature(F.col("hits")).alias("total")
    )

    def is_best_for(partition_key: str) -> Column:
        rank_order = F.desc(F.col("score") + F.col("evidence"))
        window = Window.partitionBy("layout", partition_key).orderBy(
            rank_order, "column_no", "candidate"
        )
        return F.row_number().over(window) == 1

    matches_df = (
        _score_candidates(unknown_df, known_df, totals_df)
        .where(F.col("score") >= min_score)
        .withColumn("mutual", is_best_for("column_no") & is_best_for("candidate"))
        .where("mutual")
    )
    return totals_df.join(matches_df, _UNKNOWN_COLUMN_KEYS, "left").select(
        *_UNKNOWN_COLUMN_KEYS,
        F.get("total", _VALUE).alias("value_count"),
        F.col("candidate").alias("matched_column"),
        "score",
    )


def apply_matches(parsed_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Rename header columns using the `match_columns` result. Other layouts are unchanged."""
    rename_pairs = F.collect_list(F.struct("column_name", "matched_column"))
    renames_df = materialize(
        matches_df.where(F.isnotnull("matched_column"))
        .groupBy("layout")
        .agg(F.map_from_entries(rename_pairs).alias("renames"))
    )
    with_layout_df = parsed_df.withColumn("layout", F.to_json("header"))
    files_df = lookup_join(with_layout_df, renames_df, ["layout"], "left")
    header = F.transform(
        "header", lambda name: F.coalesce(F.col("renames")[name], name)
    )
    return files_df.withColumn("header", header).drop("layout", "renames")
