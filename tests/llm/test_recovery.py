"""Tests that corpus jobs recover from task failures and clean up the shared scratch folder."""

from itertools import islice
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from coursetrail.llm import queries
from coursetrail.llm.conversation_repair import repair_conversations, summarize_repairs
from coursetrail.storage import scratch
from tests.llm.corpus import random_text, write_corpus
from tests.llm.test_packing import needs_vocabulary


def run_digests(spark, folder):
    return queries.run_digests(queries.read_table(spark, folder))


def repairs_in_parts(spark, folder):
    turns = queries.read_table(spark, folder, "conversations")
    return summarize_repairs(repair_conversations(turns, part_turns=4))


PIPELINE = pytest.param(corpus_pipeline.run, marks=needs_vocabulary, id="pipeline")
JOBS = [
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.personal_data,
    queries.quality_scores,
    queries.passage_repeats,
    queries.exact_duplicate_groups,
    run_digests,
    repairs_in_parts,
    PIPELINE,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a synthetic corpus with exact and near duplicates, benchmark overlap, PII, pages and chats."""
    texts = [random_text(n, 80) for n in range(30)]
    texts += [
        texts[0],
        f"{texts[1]} end",
        f"{random_text(40, 30)} {random_text(99, 12)}",
    ]
    texts += [f"{random_text(41, 30)} ana@campus.example"]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[(n, text, "en", f"source{n % 3}") for n, text in enumerate(texts)],
        benchmark=[(1, random_text(99, 30))],
        labels=[(n, n % 2) for n in range(30)],
        pages=[(1, "http://example.com/en/"), (2, "http://example.org/")],
        conversations=[(n // 9, n, "user", f"Turn {n}.") for n in range(12)],
    )


def fail_first_task_attempts(
    monkeypatch: pytest.MonkeyPatch, marker_path: Path
) -> None:
    """Make each ``mapInArrow`` task fail on its first attempt, after yielding its first batch."""
    map_in_arrow = DataFrame.mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            if TaskContext.get().attemptNumber():
                yield from func(batches)
                return
            yield from islice(func(batches), 1)
            marker_path.touch()
            raise InterruptedError("This task is lost")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)


@pytest.mark.parametrize("job", JOBS)
def test_task_retries_do_not_change_result(spark, folder, tmp_path, monkeypatch, job):
    expected = sorted(job(spark, folder).collect())
    fail_first_task_attempts(monkeypatch, tmp_path / "broken")
    assert sorted(job(spark, folder).collect()) == expected
    assert expected and (tmp_path / "broken").exists()


@pytest.mark.parametrize("job", [*JOBS, queries.url_verdicts])
def test_unreferenced_scratch_tables_are_removed(
    spark, folder, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: tmp_path.as_uri())
    result_df = job(spark, folder)
    input_dirs = {Path(urlparse(file).path).parent for file in result_df.inputFiles()}
    assert set(tmp_path.glob("*/table-*")) <= input_dirs
    assert result_df.collect()
