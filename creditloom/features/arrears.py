"""Peak arrears features per member, derived from the ageing snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditloom.features.timeline import EventHistory
from creditloom.functions.amounts import flag
from creditloom.functions.codes import is_non_performing
from creditloom.operators.frames import alias_columns
from creditloom.operators.measures import Measure, aggregate_exprs, max_measure

# Maps each feature to the ageing column whose maximum it holds.
MAX_AMOUNT_COLUMNS = {
    "max_overdue_0_30": "overdue_0_30",
    "max_overdue_31_60": "overdue_31_60",
    "max_par30_amount": "par_30_amount",
    "max_par90_amount": "par_90_amount",
}


def _peak_arrears_measures() -> dict[str, Measure]:
    amount_measures = {
        feature: max_measure(col(column))
        for feature, column in MAX_AMOUNT_COLUMNS.items()
    }
    return {"ever_npa": max_measure(flag(is_non_performing())), **amount_measures}


def compute_peak_arrears_per_member(ageing: DataFrame) -> DataFrame:
    """Compute each member's ever-non-performing flag and maximum overdue and at-risk amounts."""
    return (
        ageing.filter(col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(*alias_columns(**aggregate_exprs(_peak_arrears_measures())))
    )


def build_history(ageing: DataFrame) -> EventHistory:
    """Build the event history for a borrower's peak arrears in the snapshots before disbursal."""
    measures = _peak_arrears_measures()
    features = {name: col(name) for name in measures}
    return EventHistory(ageing, col("snapshot_date"), measures, features)
