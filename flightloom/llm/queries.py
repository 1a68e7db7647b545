"""Queries that run the corpus operators with production parameters on a Parquet data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.llm import warc
from flightloom.llm.bloom_lm import score_texts, train_model
from flightloom.llm.decontamination import find_leaks
from flightloom.llm.jaccard import find_similarity_groups
from flightloom.llm.language import identify_languages, train_language_models
from flightloom.llm.neighbours import group_similar_embeddings
from flightloom.llm.packing import pack_documents
from flightloom.llm.runtime import materialize
from flightloom.llm.sharding import assign_shards
from flightloom.llm.substrings import remove_duplicate_spans
from flightloom.llm.toxicity import train_toxicity_model, score_toxicity
from flightloom.sources.tables import load_table, load_tables
from flightloom.storage import create_scratch_dir

END_OF_DOCUMENT = 1
SHARDS = range(64)


def get_tokenizer_path() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given deterministic fold. A null id is in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on two thirds of the documents."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    models = train_language_models(docs.where(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), models)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def add_piece_checksums(pieces: DataFrame) -> DataFrame:
    """Return packed document pieces with a CRC32 checksum of their token ids."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    docs = load_table(spark, data_dir, "documents")
    return add_piece_checksums(
        pack_documents(docs, get_tokenizer_path(), END_OF_DOCUMENT)
    ).drop("ids")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item ids and word count."""
    docs, benchmark = load_tables(spark, data_dir, "documents", "benchmark")
    item_ids = F.array_join(
        F.sort_array(F.collect_set("item_id")).cast("array<string>"), ","
    )
    by_doc = find_leaks(docs, benchmark).groupBy("doc_id")
    leaks = by_doc.agg(
        F.sum("matched_words").alias("matched_words"), item_ids.alias("items")
    )
    joined = docs.select("doc_id").join(leaks, "doc_id", "left")
    return joined.select(
        "doc_id", F.isnotnull("items").alias("contaminated"), "matched_words", "items"
    ).fillna({"matched_words": 0, "items": ""})


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot and one of 64 shards."""
    return assign_shards(load_table(spark, data_dir, "documents"), "doc_id", SHARDS)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log probability under a model trained on 80% of the documents."""
    docs = load_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 1)
    model = train_model(docs.where(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 80% of the documents."""
    (docs, labels), held_out = load_tables(
        spark, data_dir, "documents", "labels"
    ), _in_fold(5, 0)
    model = train_toxicity_model(docs, labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, read them back and return each record's metadata."""
    archive_dir = create_scratch_dir(spark, "archives")
    warc.write_archives(
        warc.build_page_chunks(load_table(spark, data_dir, "pages")), archive_dir
    )
    index = materialize(
        warc.build_record_index(warc.read_archives(spark, archive_dir)), "archive-index"
    )
    return warc.resolve_revisits(index).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").alias("refers_to"),
        "intact",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return find_similarity_groups(load_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans seen in earlier documents; return word counts and a digest of the kept text."""
    deduplicated = remove_duplicate_spans(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    text = F.coalesce("text", F.lit(""))
    normalised_text = F.trim(
        F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity >= 0.98 and flag one to keep per group."""
    return group_similar_embeddings(load_table(spark, data_dir, "embeddings"))
