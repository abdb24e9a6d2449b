"""Test that operators return the same rows when shuffle output is lost mid-job, as happens on executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from tests.llm.corpora import replace_random_words, edge_case_docs, random_text, table
from tests.support import assert_same_rows
from tickerloom.llm import queries, warc
from tickerloom.workspace import new_scratch_path

# Spark aborts a stage after four consecutive failed attempts.
MAX_FAILURES = 3


@contextmanager
def losing_shuffle_output(spark) -> Iterator[list[int]]:
    """Unregister all map outputs as soon as a new shuffle produces any. Yields the IDs of the triggering shuffles."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    stop_event = Event()
    lost_shuffle_ids = []
    baseline_id = spark.sparkContext._jsc.sc().newShuffleId()

    def inject_failures() -> None:
        while len(lost_shuffle_ids) < MAX_FAILURES and not stop_event.wait(0.01):
            latest_id = max(
                map(int, tracker.shuffleStatuses().keys().mkString(" ").split()),
                default=baseline_id,
            )
            if latest_id > max(
                lost_shuffle_ids, default=baseline_id
            ) and tracker.getNumAvailableOutputs(latest_id):
                tracker.removeOutputsOnExecutor(spark_env.executorId())
                lost_shuffle_ids.append(latest_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield lost_shuffle_ids
        finally:
            stop_event.set()
        future.result()


def archived_pages(spark, folder: str):
    pages_df = queries.read_table(spark, folder, "documents").selectExpr(
        "doc_id page_id", "source url", "text html"
    )
    archives = warc.normalize_archives(
        warc.write_archives(pages_df, new_scratch_path(spark)), new_scratch_path(spark)
    )
    return warc.read_pages(warc.read_index(archives))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("corpus")
    docs = edge_case_docs() + [
        (i, replace_random_words(random_text(i % 5, 120), i, i % 3)) for i in range(30)
    ]
    docs_df = table(
        spark,
        [(*doc, f"host{i % 3}") for i, doc in enumerate(docs)],
        "doc_id",
        "text",
        "source",
    )
    docs_df.write.parquet(f"{folder}/documents.parquet")
    table(spark, [(1, random_text(1, 30))], "item_id", "text").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        queries.token_shard_checksums,
        queries.quality_verdicts,
        queries.repeated_passage_removal,
        queries.language_model_scores,
        queries.near_duplicate_components,
        queries.benchmark_contamination,
        queries.repeated_line_removal,
        archived_pages,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, corpus, job):
    expected = job(spark, corpus).toArrow()
    with losing_shuffle_output(spark) as lost_shuffle_ids:
        actual = job(spark, corpus).toArrow()
    assert lost_shuffle_ids
    assert_same_rows(actual, expected)
