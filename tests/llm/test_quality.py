"""Tests for the weakly supervised quality rules and the naive Bayes SVM classifier."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from creditloom.llm import jobs, quality_rules
from creditloom.llm.quality_classifier import (
    QualityClassifier,
    dual_coordinate_descent,
    log_count_ratios,
)
from creditloom.llm.statements import BASE_QUALITY_COUNTS_SQL
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_corpus_rows,
)
from tests.support import (
    assert_matches_sql,
    collect_by_key,
    get_executed_plan,
    create_df,
    sort_rows,
    collect_sorted_rows,
)

VERDICT_COLUMNS = ["kept", "quality_probability", "objections"]


def test_rules_match_reference_sql_and_labels(spark, sample_corpus):
    verdicts_df = jobs.quality_verdicts(spark, sample_corpus)
    assert_matches_sql(
        verdicts_df.drop(*VERDICT_COLUMNS), sample_corpus, BASE_QUALITY_COUNTS_SQL
    )
    assert verdicts_df.filter("base_failed AND kept").isEmpty()
    predictions = dict(
        collect_sorted_rows(
            verdicts_df.filter("NOT base_failed").select("doc_id", "kept")
        )
    )
    labels = read_corpus_rows(sample_corpus, "labels", "doc_id", "quality")
    assert (
        np.mean(
            [
                predictions[doc_id] == label
                for doc_id, label in labels
                if doc_id in predictions
            ]
        )
        > 0.99
    )


def test_base_counts_match_hand_computed_values(spark):
    lines = "é\xa0x #1\n \né\xa0x #1\n \né\xa0x #1\r"
    texts = ["a b c a b c d", lines, "x x x x", "a b", "c a b c"]
    verdicts_df = quality_rules.evaluate_quality(
        create_documents_df(spark, enumerate(texts)).coalesce(1)
    )
    assert [row[1:6] for row in collect_sorted_rows(verdicts_df)] == [
        (7, 7, 0, 0, 6),
        (6, 15, 3, 1, 6),
        (4, 4, 0, 0, 4),
        (2, 2, 0, 0, 0),
        (4, 4, 0, 0, 0),
    ]


def test_estimates_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((20_000, 5)) < accuracies, true_labels, -true_labels)
    votes[rng.random(votes.shape) < 0.3] = 0
    class_prior, *estimates = quality_rules.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert class_prior == pytest.approx(0.7, abs=0.02)
    np.testing.assert_allclose(estimates, [accuracies, accuracies], atol=0.03)


def test_tolerates_single_rule_violation_but_rejects_multiple(spark):
    clean_texts = [generate_text(seed, 100) for seed in range(40)]
    # Intentionally inject symbols and a repeated line into the synthetic text.
    noisy_texts = [text.replace(" ", "### ") for text in clean_texts[:8]]
    docs_df = create_documents_df(
        spark, enumerate([clean_texts[0] + "\nok" * 5, *clean_texts, *noisy_texts])
    )
    verdicts = collect_by_key(
        quality_rules.evaluate_quality(docs_df).select("doc_id", "kept", "objections")
    )
    assert verdicts[0] == (True, "duplicate_lines")
    assert [is_kept for is_kept, _ in verdicts.values()] == [True] * 41 + [False] * 8


def test_rules_handle_edge_case_rows_and_filter_without_shuffle(odd_docs, no_docs):
    verdicts = collect_sorted_rows(quality_rules.evaluate_quality(odd_docs))
    assert len(verdicts) == len(EDGE_CASE_ROWS)
    assert [row[1:8] for row in verdicts[1:4]] == [(0, 0, 0, 0, 0, True, False)] * 3
    filtered_df = quality_rules.filter_by_quality(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == [5, 5, 2**62, None]
    plan = get_executed_plan(filtered_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert collect_sorted_rows(quality_rules.evaluate_quality(no_docs)) == []
    assert collect_sorted_rows(quality_rules.filter_by_quality(no_docs)) == []


def test_dual_coordinate_descent_minimises_the_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(60, 3))
    labels = np.sign(features @ [1, -2, 0] + 0.5 + rng.normal(size=60))
    weights, bias = dual_coordinate_descent(
        [np.arange(3)] * 60,
        list(features),
        labels,
        3,
        cost=0.5,
        tolerance=1e-7,
        max_passes=5_000,
    )

    def objective(params):
        return (
            params @ params / 2
            + 0.5
            * np.maximum(0, 1 - labels * (features @ params[:3] + params[3])).sum()
        )

    solution = np.append(weights, bias)
    perturbations = rng.normal(scale=0.01, size=(500, 4))
    assert objective(solution) <= min(
        objective(solution + delta) for delta in perturbations
    )


def test_log_count_ratios_favour_the_class_containing_the_feature():
    rows = [np.array([0, 1])] * 8 + [np.array([1, 2])] * 2
    only_good, both, only_bad, unseen = log_count_ratios(
        rows, np.array([1] * 8 + [-1] * 2)
    )[:4]
    assert only_good > 1 > abs(both) > unseen == 0 > -1 > only_bad


def test_classifier_is_accurate_on_held_out_data_without_label_leakage(
    spark, sample_corpus, tmp_path
):
    scores = collect_by_key(jobs.quality_scores(spark, sample_corpus))
    assert len(scores) == len(read_corpus_rows(sample_corpus, "documents", "doc_id"))
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.5)
        for _, score, prediction in scores.values()
    )
    labels = read_corpus_rows(sample_corpus, "labels", "doc_id", "quality")
    is_correct = [
        scores[doc_id][2] == label for doc_id, label in labels if scores[doc_id][0]
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.97

    flipped_quality = when(jobs.is_held_out(), 1 - col("quality")).otherwise(
        col("quality")
    )
    flipped_labels_df = jobs.read_table(spark, sample_corpus, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = jobs.read_table(spark, sample_corpus, "documents").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_key(jobs.quality_scores(spark, str(tmp_path))) == scores


def test_classifier_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs):
    rows = [
        (5, 1),
        (5, 1),
        (8, 0),
        (8, 1),
        (-7, 0),
        (1, 0),
        (4, None),
        (None, 1),
        (99, 0),
    ]
    labels_df = create_df(spark, "doc_id long, quality int", rows)
    classifier = QualityClassifier.fit(odd_docs, labels_df, cost=100)
    scored_rows = collect_sorted_rows(classifier.classify(odd_docs))
    assert [row[0] for row in scored_rows] == [
        doc_id for doc_id, _ in sort_rows(EDGE_CASE_ROWS)
    ]
    assert scored_rows[1][1] == scored_rows[2][1] < 0.5
    filtered_df = classifier.keep_good(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert (
        [row[0] for row in collect_sorted_rows(filtered_df)]
        == [row[0] for row in scored_rows if row[2]]
        != []
    )
    assert collect_sorted_rows(classifier.classify(no_docs)) == []

    untrained_scores_df = QualityClassifier.fit(no_docs, labels_df).classify(odd_docs)
    assert {row[1:] for row in collect_sorted_rows(untrained_scores_df)} == {(0.5, 1)}
