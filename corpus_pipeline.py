"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``. All but the last preserve their input columns, so
any of them can be skipped or run independently. See the operators' docstrings for how null texts,
null ids and duplicate rows are handled.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.llm.decontamination import drop_contaminated
from flightloom.llm.jaccard import deduplicate_by_similarity
from flightloom.llm.language import filter_known_languages, train_language_models
from flightloom.llm.packing import pack_documents
from flightloom.llm.queries import (
    END_OF_DOCUMENT,
    add_piece_checksums,
    get_tokenizer_path,
)
from flightloom.llm.runtime import interim_tables, materialize
from flightloom.llm.substrings import deduplicate_substrings
from flightloom.session import build_session
from flightloom.sources.tables import load_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train language models on ``lang`` labels and drop texts not mostly in a known language."""
    return filter_known_languages(docs, train_language_models(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle similarity)."""
    return deduplicate_by_similarity(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove substrings seen in earlier documents, update ``n_chars``, and drop emptied texts."""
    deduped_df = deduplicate_substrings(docs)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(deduped_df.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased item from the ``benchmark`` table."""
    return drop_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack into 2048-token sequences, returning one row per piece with its ids."""
    return add_piece_checksums(
        pack_documents(docs, get_tokenizer_path(), END_OF_DOCUMENT)
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each stage."""
    docs = load_table(spark, data_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with interim_tables(spark, "corpus-stages") as save:
        for _, stage in filter_stages:
            docs = save(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir), "training-sequences")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("destination", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.destination)


if __name__ == "__main__":
    main()
