"""Build the feature table by joining all feature domains for each loan."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from creditloom.features import (
    arrears,
    attendance,
    branches,
    groups,
    guarantors,
    kyc,
    members,
    prior_loans,
    repayment,
    savings,
)
from creditloom.features.catalog import (
    CATEGORICAL_FEATURES,
    FEATURES,
    ZERO_FILL_FEATURES,
)
from creditloom.features.loans import loan_size_features
from creditloom.labels.first_payment import label_installments, join_loans
from creditloom.operators.concurrent import materialize_all, run_concurrently
from creditloom.operators.frames import join_all
from creditloom.operators.joins import lookup_join
from creditloom.sources.loan_book import LoanBook
from creditloom.storage.scratch import materialize

# Loan columns required by the group, branch and prior-loan features.
_LENDING_COLUMNS = (
    "loan_id",
    "member_id",
    "branch_id",
    "loan_product_id",
    "sanctioned_amount",
    "status",
    "disbursed_at",
    "updated_at",
)


@dataclass(frozen=True)
class BookSummary:
    """Precomputed loan book aggregates used to build the features of any loan.

    The large tables are aggregated once into scratch tables with a row per member, branch or loan.
    Training rows, unlabelled loans and incoming applications all get their features from these
    tables through the same code path.
    """

    per_member: tuple[DataFrame, ...]
    per_branch: DataFrame
    guarantors: DataFrame
    past_loans: DataFrame

    @classmethod
    def of(cls, book: LoanBook, as_of: datetime) -> "BookSummary":
        """Summarise ``book``, computing independent domains concurrently."""
        book.tables()
        (past_loans, group_features, per_branch), per_member, guarantor_features = (
            run_concurrently(
                book.spark,
                lambda: _build_lending_summaries(book),
                lambda: _build_member_summaries(book, as_of),
                lambda: materialize(
                    guarantors.compute_features_per_loan(
                        book.guarantees, book.exposure_snapshots
                    )
                ),
            )
        )
        return cls(
            (*per_member, group_features), per_branch, guarantor_features, past_loans
        )

    def narrowed_to(self, loans: DataFrame) -> "BookSummary":
        """Filter the summary for a small set of ``loans`` to avoid shuffling unrelated rows."""
        borrower_ids = loans.select("member_id").distinct()
        return BookSummary(
            tuple(df.join(borrower_ids, "member_id", "semi") for df in self.per_member),
            self.per_branch,
            self.guarantors.join(loans, "loan_id", "semi"),
            lookup_join(self.past_loans, borrower_ids, "member_id", how="semi"),
        )

    def describe_loans(self, loans: DataFrame) -> DataFrame:
        """Return ``loan_id``, ``member_id`` and all features, even for loans not in the book."""
        loan_features = self._with_history(loans).join(
            self.guarantors, "loan_id", "left"
        )
        return self._with_context(loan_features, loans).select(
            "loan_id", "member_id", *FEATURES
        )

    def describe_labels(self, labels: DataFrame, loans: DataFrame) -> DataFrame:
        """Return ``installment_id``, ``loan_id``, all features and ``fpd`` for each label.

        Labels with no matching loan are kept.
        """
        loan_features = self._with_history(loans).join(
            self.guarantors, "loan_id", "full"
        )
        labelled = self._with_context(join_loans(labels, loan_features), loans)
        return labelled.select("installment_id", "loan_id", *FEATURES, "fpd")

    def _with_history(self, loans: DataFrame) -> DataFrame:
        return prior_loans.with_prior_loan_features(
            loans,
            self.past_loans,
            prior_loans.count(),
            prior_loans.punctuality_features(),
            prior_loans.delinquency_features(),
            prior_loans.closure_features(),
        )

    def _with_context(self, df: DataFrame, loans: DataFrame) -> DataFrame:
        """Add branch, borrower and derived features to ``df``.

        The wide borrower table is joined last to minimise shuffled data. The member tables are
        first joined to each other on their unique keys, so skew from a borrower with many loans
        affects only one lookup join.
        """
        borrower_features = join_all(
            loans.select("member_id").distinct(), self.per_member, "member_id"
        )
        df = lookup_join(
            lookup_join(df, self.per_branch, "branch_id"),
            borrower_features,
            "member_id",
        )
        derived_features = {
            **loan_size_features(),
            **savings.loan_coverage_features(),
            **kyc.review_timing_features(),
        }
        return df.withColumns(derived_features).fillna(0, list(ZERO_FILL_FEATURES))


def feature_table(book: LoanBook, as_of: datetime) -> DataFrame:
    """Return one row per labelled first installment with all features of its loan."""
    labels = label_installments(book.installments, as_of)
    return BookSummary.of(book, as_of).describe_labels(labels, book.loans)


def build_categorical_table(book: LoanBook, as_of: datetime) -> DataFrame:
    """Build only the categorical columns of :func:`feature_table` from their four source tables."""
    labelled = join_loans(label_installments(book.installments, as_of), book.loans)
    kyc_statuses = kyc.get_latest_checks(book.kyc_submissions).select(
        "member_id", "kyc_status"
    )
    demographics = book.members.select("member_id", *members.DEMOGRAPHIC_COLUMNS)
    borrower_features = demographics.join(kyc_statuses, "member_id", "full")
    return lookup_join(labelled, borrower_features, "member_id").select(
        "installment_id", *CATEGORICAL_FEATURES
    )


def _build_member_summaries(book: LoanBook, as_of: datetime) -> list[DataFrame]:
    return materialize_all(
        book.spark,
        lambda: savings.per_member(book.transactions, book.savings_accounts, as_of),
        lambda: savings.penalties(book.penalties, as_of),
        lambda: attendance.compute_absence_streaks(book.attendance, book.meetings),
        lambda: attendance.compute_recent_attendance(book.attendance, book.meetings),
        lambda: members.build_member_profiles(book.members, as_of),
        lambda: members.compute_borrowing_frequency(book.loans, book.members, as_of),
        lambda: kyc.per_member(book.kyc_submissions, book.members),
        lambda: arrears.compute_peak_arrears_per_member(book.ageing),
    )


def _build_lending_summaries(book: LoanBook) -> list[DataFrame]:
    """Build loan outcomes, then derive per-member group features and branch features from them."""
    loans_with_payments = repayment.with_payment_counts(
        book.loans.select(*_LENDING_COLUMNS), book.installments
    )
    past_loans = materialize(prior_loans.with_arrears(loans_with_payments, book.ageing))
    derived_summaries = materialize_all(
        book.spark,
        lambda: groups.per_member(book.members, past_loans, book.ageing),
        lambda: branches.compute_branch_performance(past_loans, book.ageing),
    )
    return [past_loans, *derived_summaries]
