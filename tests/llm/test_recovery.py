"""Tests that operators return the same rows when shuffle output is lost during execution."""

import random
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

from flightloom.llm import queries
from flightloom.llm.jaccard import find_similarity_groups
from flightloom.llm.substrings import remove_duplicate_spans
from tests.helpers import assert_rows_equal, to_normalized_tuples
from tests.llm.corpus import (
    create_documents_df,
    apply_random_edits,
    reference_components,
    reference_novel_words,
    generate_diverse_text,
    words_of,
)


@contextmanager
def losing_workers(spark: SparkSession, every_jobs: int = 3) -> Iterator[None]:
    """During some jobs, tell the scheduler that the worker holding all shuffle files was lost."""
    sc = spark.sparkContext
    stop_event = Event()
    rng = random.Random(0)
    jvm_sc = sc._jsc.sc()
    host = jvm_sc.env().blockManager().blockManagerId().host()

    def inject_failures() -> int:
        seen_job_ids = set()
        while not stop_event.wait(rng.uniform(0.01, 0.1)):
            for job_id in set(sc.statusTracker().getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.add(job_id)
                if len(seen_job_ids) % every_jobs == 0:
                    jvm_sc.dagScheduler().workerRemoved(
                        "worker", host, "lost for the test"
                    )
        return len(seen_job_ids) // every_jobs

    with ThreadPoolExecutor(1) as pool:
        failure_count = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert failure_count.result() > 0


def generate_near_duplicates(rng: random.Random) -> dict[int, str]:
    originals = [generate_diverse_text(rng, 120) for _ in range(12)]
    return dict(
        enumerate(
            apply_random_edits(rng, text, n % 4) for text in originals for n in range(8)
        )
    )


def test_similarity_grouping_recovers_from_worker_loss(spark, rng):
    texts = generate_near_duplicates(rng)
    with losing_workers(spark):
        assert_rows_equal(
            find_similarity_groups(create_documents_df(spark, texts.values())),
            reference_components(texts),
        )


def test_substring_deduplication_recovers_from_worker_loss(spark, rng, many_buckets):
    texts = generate_near_duplicates(rng)
    with losing_workers(spark):
        rows = remove_duplicate_spans(
            create_documents_df(spark, texts.values())
        ).collect()
    assert {row.doc_id: words_of(row.text) for row in rows} == reference_novel_words(
        texts
    )


def test_archives_each_page_exactly_once_after_worker_loss(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = to_normalized_tuples(queries.archived_pages(spark, data_dir))
    with losing_workers(spark, every_jobs=1):
        assert_rows_equal(queries.archived_pages(spark, data_dir), expected)
