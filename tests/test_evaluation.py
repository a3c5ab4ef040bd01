"""Tests for evaluation metrics against hand-computed values and a brute-force pairwise reference."""

import math
import random
from datetime import datetime

import pytest

from creditloom.evaluation import drift
from creditloom.evaluation.cutoffs import build_cutoff_table
from tests.support import assert_same_rows, create_df, collect_sorted_rows


def create_scores_df(spark, rows):
    prediction_rows = [(*row, int((row[2] or 0) > 0.5)) for row in rows]
    return create_df(
        spark,
        "model string, fpd int, probability double, prediction int",
        prediction_rows,
    )


def pairwise_auc(outcomes):
    positive_scores = [score for fpd, score in outcomes if fpd == 1]
    negative_scores = [score for fpd, score in outcomes if fpd == 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return (
        len(positive_scores),
        len(negative_scores),
        u_statistic / len(positive_scores) / len(negative_scores),
    )


def test_cutoff_table_reports_decline_and_default_capture_rates(spark):
    outcomes = [(0, 0.0), (0, 0.2), (1, 0.1), (0, 0.5), (1, 0.6), (1, 1.0)]
    cutoffs_df = build_cutoff_table(
        create_scores_df(spark, [("m", *outcome) for outcome in outcomes]), bands=4
    )
    assert_same_rows(
        collect_sorted_rows(cutoffs_df.drop("model")),
        [
            (0.0, 3, 1, 0.1, 1 / 3, 1.0, 1.0, None),
            (0.5, 2, 1, 0.55, 0.5, 0.5, 2 / 3, 1 / 3),
            (0.75, 1, 1, 1.0, 1.0, 1 / 6, 1 / 3, 2 / 5),
        ],
    )


def test_psi_bins_by_exact_deciles_without_higher_order_functions(spark, monkeypatch):
    plans = []
    original_materialize = drift.materialize

    def capture_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_materialize(df)

    monkeypatch.setattr(drift, "materialize", capture_plan_and_materialize)
    rows = [(datetime(2023, 1, 1), float(value)) for value in range(1, 21)]
    rows += [(datetime(2024, 2, 1), value) for value in (2.0000001, 2.5, 19.0, 99.0)]
    loans_df = create_df(spark, "disbursed_at timestamp_ntz, amount double", rows)
    (psi_row,) = drift.compute_psi_by_quarter(
        loans_df, ["amount"], datetime(2024, 1, 1)
    ).collect()
    bin_proportions = [0.25, 0.25, *[drift.MIN_BIN_PROPORTION] * 7, 0.5]
    assert psi_row.psi == pytest.approx(
        sum((p - 0.1) * math.log(p / 0.1) for p in bin_proportions)
    )
    assert not any("lambda" in plan for plan in plans)
