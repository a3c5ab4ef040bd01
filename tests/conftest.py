"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from creditloom.features.table import feature_table
from creditloom.models.classifiers import SETTINGS_PREFIX
from creditloom.models.scorecard import Scorecard
from creditloom.session import start_session
from creditloom.settings import DEFAULT_AS_OF
from creditloom.sources.loan_book import LoanBook
from creditloom.storage.scratch import materialize
from tests.awkward_book import generate_edge_case_tables
from tests.support import session_settings, write_book


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session tuned for thousands of tiny jobs: small buffers and the C1 JIT compiler only.

    Failed tasks are retried, as on a cluster.
    """
    folder = tmp_path_factory.mktemp("spark")
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    session = start_session(
        "creditloom tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={folder}",
            "spark.buffer.pageSize": "1m",
            "spark.broadcast.blockSize": "128k",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.log.level": "ERROR",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_book(data_folder) -> str:
    """A realistic loan book of about a thousand members."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def sample_features(spark, sample_book):
    return materialize(feature_table(LoanBook(spark, sample_book), DEFAULT_AS_OF))


@pytest.fixture(scope="session")
def awkward_book(tmp_path_factory) -> str:
    """A small loan book with nulls, ties, duplicates, orphaned rows and skewed keys."""
    return write_book(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory) -> str:
    return write_book(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_models(spark):
    """Use few trees and iterations for tests that do not depend on model quality."""
    params = {
        "random_forest.numTrees": 5,
        "boosted_trees.maxIter": 4,
        "neural_network.maxIter": 3,
    }
    with session_settings(
        spark, {SETTINGS_PREFIX + name: value for name, value in params.items()}
    ):
        yield


@pytest.fixture
def scored_rows(monkeypatch):
    """Track the number of rows passed to each classifier for scoring."""
    original_score, row_counts = Scorecard.score, {}

    def score_spy(scorecard, df, *passthrough_columns):
        row_counts[scorecard.name] = row_counts.get(scorecard.name, 0) + df.count()
        return original_score(scorecard, df, *passthrough_columns)

    monkeypatch.setattr(Scorecard, "score", score_spy)
    return row_counts
