"""Jobs that train, compare, explain and apply the default prediction models."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from creditloom.evaluation.cutoffs import build_cutoff_table
from creditloom.features.prior_loans import borrower_segment
from creditloom.features.table import BookSummary, feature_table
from creditloom.features.underwriting import build_underwriting_table
from creditloom.labels.first_payment import label_installments, get_unlabelled_loans
from creditloom.labels.summaries import compute_class_balance
from creditloom.models import explanation, study, tuning
from creditloom.models.classifiers import CLASSIFIERS
from creditloom.models.experiment import Experiment
from creditloom.models.scorecard import Scorecard
from creditloom.operators.concurrent import run_concurrently
from creditloom.operators.frames import union_by_name
from creditloom.preparation.splits import filter_fold
from creditloom.settings import DEFAULT_AS_OF, MAX_FIT_ROWS
from creditloom.sources import audit
from creditloom.sources.loan_book import LoanBook
from creditloom.storage.output import JobOutput
from creditloom.storage.scratch import materialize, materialize_with_cleanup


def default_model_run(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Run the full pipeline: load, label, build features, split, fit five classifiers, compare.

    Returns one row per classifier. Writes reports on the data at each stage, each classifier's
    precision and recall, and the best model's confusion matrix and top features. All five are
    trained on the same sample of at most ``max_fit_rows`` training rows.
    """
    book = LoanBook(spark, source)
    job_output = JobOutput(spark, output)
    job_output.report_all(
        tables=audit.summarise_tables(book.tables()),
        status_counts=audit.status_counts(book),
        label_distribution=compute_class_balance(book.installments, as_of),
    )
    experiment = Experiment.prepare(
        _materialize_features(book, as_of), max_fit_rows=max_fit_rows
    )
    return study.compare_all(experiment, job_output)


def train_logistic_regression(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Fit a logistic regression on the training fold, and score all labelled rows."""
    experiment = _experiment(spark, source, as_of)
    return study.fit_one(experiment, "logistic_regression", JobOutput(spark, output))


def train_decision_tree(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit an unpruned tree on up to ``max_fit_rows`` training rows; score all labelled rows."""
    experiment = _experiment(spark, source, as_of, max_fit_rows)
    return study.fit_one(experiment, "decision_tree", JobOutput(spark, output))


def train_random_forest(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Fit 100 unpruned trees on up to ``max_fit_rows`` training rows; score all labelled rows."""
    experiment = _experiment(spark, source, as_of, max_fit_rows)
    return study.fit_one(experiment, "random_forest", JobOutput(spark, output))


def train_boosted_trees(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Fit 200 gradient-boosted trees on the training fold, and score all labelled rows."""
    experiment = _experiment(spark, source, as_of)
    return study.fit_one(experiment, "boosted_trees", JobOutput(spark, output))


def train_neural_network(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
) -> DataFrame:
    """Fit a small dense network on the standardised training fold, and score all labelled rows."""
    experiment = _experiment(spark, source, as_of)
    return study.fit_one(experiment, "neural_network", JobOutput(spark, output))


def network_training_history(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the neural network's loss and accuracy per epoch to show when overfitting starts."""
    experiment = _experiment(spark, source, as_of)
    return study.training_history(experiment, experiment.fit("neural_network"))


def boosted_trees_tuning(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Tune boosted tree depth and count by cross-validation, and test the best model once."""
    return tuning.cross_validate(_materialize_features(LoanBook(spark, source), as_of))


def logistic_coefficients(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the standardised coefficients of a logistic regression fit on all labelled rows."""
    return explanation.get_standardised_coefficients(
        _materialize_features(LoanBook(spark, source), as_of)
    )


def score_reason_codes(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return reason codes: the three features that most increase each loan's default risk."""
    book = LoanBook(spark, source)
    labels = label_installments(book.installments, as_of)
    summary = BookSummary.of(book, as_of)
    features_df = materialize(summary.describe_labels(labels, book.loans))
    return explanation.compute_reason_codes(
        features_df, summary.describe_loans(book.loans)
    )


def feature_importance_top20(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """List the top 20 features by importance for the random forest and the boosted trees.

    Both are trained on the same sample of at most ``max_fit_rows`` training rows.
    """
    experiment = _experiment(spark, source, as_of, max_fit_rows)
    ensemble_names = [
        name for name, classifier in CLASSIFIERS.items() if classifier.ranks_features
    ]
    scorecards = run_concurrently(
        spark, *(partial(experiment.fit, name) for name in ensemble_names)
    )
    return explanation.select_top_features(
        union_by_name(
            explanation.get_feature_importances(spark, scorecard)
            for scorecard in scorecards
        )
    )


def domain_top_features(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each feature domain's total importance and top feature for the boosted trees."""
    experiment = _experiment(spark, source, as_of)
    return explanation.aggregate_importance_by_domain(
        explanation.get_feature_importances(spark, experiment.fit("boosted_trees"))
    )


def auc_by_borrower_history(
    spark: SparkSession, source: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the boosted trees' ROC-AUC for first-time and repeat borrowers."""
    experiment = _experiment(spark, source, as_of)
    scores = experiment.scores(experiment.fit("boosted_trees"), "prior_loan_count")
    return study.by_segment(scores.withColumn("segment", borrower_segment()), "segment")


def score_cutoff_table(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    classifier: str = "logistic_regression",
) -> DataFrame:
    """Report the test loans declined and the defaults avoided at each probability cutoff.

    The classifiers have low recall at a cutoff of 0.5, so a lender has to choose a lower one.
    """
    experiment = _experiment(spark, source, as_of)
    return build_cutoff_table(
        filter_fold(experiment.scores(experiment.fit(classifier)), "test")
    )


def underwriting_backtest(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    classifier: str = "logistic_regression",
    test_days: int = 365,
) -> DataFrame:
    """Run an out-of-time backtest on features as of disbursal, with metrics per test quarter.

    A random split of the full feature table leaks future data through both the features and the
    split. This backtest estimates ROC-AUC on new applications: the model and its preprocessing
    are fit only on rows whose labels were known at the start of the test period.
    """
    features_df = build_underwriting_table(
        LoanBook(spark, source), as_of, "fpd_deadline"
    )
    experiment = Experiment.as_of_date(features_df, as_of - timedelta(days=test_days))
    is_test = col("fold") == "test"
    test_scores = experiment.scores(
        experiment.fit(classifier), "disbursed_at", only=is_test
    )
    quarter = trunc(col("disbursed_at").cast("date"), "quarter")
    quarterly_metrics = study.by_segment(
        test_scores.withColumn("payout_quarter", quarter), "payout_quarter"
    )
    return quarterly_metrics.drop("labelled", "defaults")


def score_unlabelled_loans(
    spark: SparkSession,
    source: str,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    output: str | None = None,
    classifier: str = "boosted_trees",
) -> DataFrame:
    """Fit and save a scorecard, then score the loans that have no label yet.

    Writes the scorecard to ``scorecards`` and the scores to the ``unlabelled_scores`` table.
    """
    book = LoanBook(spark, source)
    job_output = JobOutput(spark, output)
    labels = label_installments(book.installments, as_of)
    summary = BookSummary.of(book, as_of)
    experiment = Experiment.prepare(
        materialize(summary.describe_labels(labels, book.loans))
    )
    experiment.fit(classifier).save(spark, job_output.path("scorecards"))

    scorecard = Scorecard.load(spark, job_output.path("scorecards"))
    unlabelled_df = summary.describe_loans(get_unlabelled_loans(book.loans, labels))
    scores = scorecard.score(unlabelled_df, "loan_id", "member_id")
    return job_output.table("unlabelled_scores").replace(scores)


def _experiment(
    spark: SparkSession, source: str, as_of: datetime, max_fit_rows: int | None = None
) -> Experiment:
    features_df = _materialize_features(LoanBook(spark, source), as_of)
    return Experiment.prepare(features_df, max_fit_rows=max_fit_rows)


def _materialize_features(book: LoanBook, as_of: datetime) -> DataFrame:
    return materialize_with_cleanup(book.spark, lambda: feature_table(book, as_of))
