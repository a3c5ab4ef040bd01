"""Score loan applications as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from creditloom.features.table import BookSummary
from creditloom.models.scorecard import Scorecard
from creditloom.storage.tables import StoredTable
from creditloom.streaming.sink import table_writer

SCORE_SCHEMA = "loan_id long, member_id long, probability double, prediction int"


def loan_scores(
    loans: DataFrame, summary: BookSummary, scorecard: Scorecard, table: StoredTable
) -> DataStreamWriter:
    """Append the score of each incoming loan to ``table``.

    Historical features come only from ``summary``, so a batch never scans the large tables and a
    loan's score is independent of the other loans in its batch.
    """

    def transform_batch(batch_df: DataFrame, _: int) -> DataFrame:
        features = summary.narrowed_to(batch_df).describe_loans(batch_df)
        return scorecard.score(features, "loan_id", "member_id")

    return table_writer(loans, table, transform_batch)
