"""Tests that operators recover when tasks fail after partial output and are retried."""

import pytest
from pyspark import TaskContext

from creditloom.llm import jobs
from creditloom.llm.near_duplicates import find_near_duplicate_classes
from creditloom.llm.token_store import TokenStore
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture
def lose_first_attempts(monkeypatch, tmp_path_factory):
    """Return a function that makes each text-reading task fail on its first attempt.

    The function returns a directory that receives one marker file per failed attempt.
    """
    failure_dir = tmp_path_factory.mktemp("lost attempts")

    def iter_failing_spans(sizes):
        task_context = TaskContext.get()
        for row_index in range(len(sizes)):
            yield slice(row_index, row_index + 1)
            if (
                task_context
                and task_context.attemptNumber() == 0
                and row_index >= len(sizes) // 2
            ):
                (failure_dir / str(task_context.taskAttemptId())).touch()
                raise RuntimeError("This failure is made up for the test.")

    def iter_failing_slices(batches):
        for batch in batches:
            for span in iter_failing_spans(batch):
                yield batch["doc_id"][span], batch["text"][span].fill_null("")

    def inject_failures():
        for module in ("tasks", "near_duplicates"):
            monkeypatch.setattr(f"creditloom.llm.{module}.spans", iter_failing_spans)
        for module in ("packing", "token_store"):
            # The patch target must match the name these modules use for document_slices.
            monkeypatch.setattr(
                f"creditloom.llm.{module}.document_slices", iter_failing_slices
            )
        return failure_dir

    return inject_failures


@pytest.fixture(scope="module")
def docs(spark):
    """Return 60 documents in 20 groups of three near-duplicates."""
    rows = [
        (doc_id, f"{generate_text(doc_id % 20, 300)} {doc_id}") for doc_id in range(60)
    ]
    return create_documents_df(spark, rows)


def test_token_store_ignores_partially_written_shards(
    docs, lose_first_attempts, tmp_path
):
    expected = collect_sorted_rows(
        TokenStore.write(docs, str(tmp_path / "calm")).read()
    )
    lose_first_attempts()
    store = TokenStore.write(docs, str(tmp_path / "troubled"))
    assert collect_sorted_rows(store.read()) == expected
    indexed_shards = {
        shard for (shard,) in collect_sorted_rows(store.index().select("shard"))
    }
    assert indexed_shards < {
        file.name for file in (tmp_path / "troubled" / "shards").iterdir()
    }


def test_packing_plan_is_unchanged_after_task_retry(docs, lose_first_attempts):
    expected = collect_sorted_rows(jobs.build_packing_plan(docs))
    failure_dir = lose_first_attempts()
    assert collect_sorted_rows(jobs.build_packing_plan(docs)) == expected
    assert any(failure_dir.iterdir())


def test_finds_all_near_duplicates_after_task_retry(docs, lose_first_attempts):
    failure_dir = lose_first_attempts()
    actual = collect_sorted_rows(find_near_duplicate_classes(docs))
    assert actual == [(doc_id, doc_id % 20, 3) for doc_id in range(60)]
    assert any(failure_dir.iterdir())
