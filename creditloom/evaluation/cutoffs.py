"""Cutoff analysis: the trade-offs of declining loans at or above a probability threshold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, floor, least, lit

from creditloom.functions.amounts import safe_divide
from creditloom.operators.frames import alias_columns

NUM_BANDS = 20


def build_cutoff_table(predictions: DataFrame, bands: int = NUM_BANDS) -> DataFrame:
    """Return one row per ``model`` and non-empty probability band, whose lower bound is ``cutoff``.

    Compare ``mean_probability`` with ``default_rate`` to check calibration within a band. The
    last three columns show the effect of declining that band and all higher ones.
    """
    band = least(floor(col("probability") * bands), lit(bands - 1))
    band_stats = predictions.groupBy("model", (band / bands).alias("cutoff")).agg(
        *alias_columns(
            row_count=count("*"),
            defaults=F.sum("fpd"),
            mean_probability=avg("probability"),
            default_rate=avg("fpd"),
        )
    )
    # Each window partition holds only one row per band.
    model_window = Window.partitionBy("model")
    declined_window = model_window.orderBy(desc("cutoff"))
    accepted_window = declined_window.rowsBetween(1, Window.unboundedFollowing)
    num_rows = F.sum("row_count")
    num_defaults = F.sum("defaults")
    return band_stats.withColumns(
        {
            "declined_share": safe_divide(
                num_rows.over(declined_window), num_rows.over(model_window)
            ),
            "defaults_avoided_share": safe_divide(
                num_defaults.over(declined_window), num_defaults.over(model_window)
            ),
            "accepted_default_rate": safe_divide(
                num_defaults.over(accepted_window), num_rows.over(accepted_window)
            ),
        }
    )
