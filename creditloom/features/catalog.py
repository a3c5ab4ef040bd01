"""Catalog of the features used to train the default prediction models."""

# Feature table columns, grouped by domain.
FEATURES_BY_DOMAIN = {
    "loan": (
        "loan_cycle",
        "sanctioned_amount",
        "num_installments",
        "is_collateral_based",
        "collateral_value",
        "loan_to_max_ratio",
        "roi_tier_1_rate",
        "thrift_eligibility_multiplier",
        "sanctioned_vs_max_diff",
        "interest_burden",
        "collateral_coverage_ratio",
    ),
    "member": (
        "member_age",
        "member_tenure",
        "is_aadhar_verified",
        "gender",
        "occupation",
        "caste_category",
        "marital_status",
        "days_to_first_loan",
        "prior_loan_count",
        "avg_loan_gap_days",
        "loan_frequency_per_year",
    ),
    "savings": (
        "savings_balance",
        "savings_tenure_months",
        "savings_to_loan_ratio",
        "penalty_count",
        "recent_penalty_flag",
        "avg_monthly_deposit",
        "deposit_consistency_months",
        "days_since_last_savings_txn",
        "deposit_growth_trend",
        "deposit_to_withdrawal_ratio",
        "inactive_savings_months",
    ),
    "group": (
        "last5_meetings_attendance",
        "max_consecutive_missed",
        "group_default_rate",
        "group_avg_repayment_rate",
        "group_stability_ratio",
    ),
    "kyc": (
        "kyc_status",
        "kyc_attempt_count",
        "kyc_days_to_review",
        "days_registration_to_kyc_approval",
        "kyc_rejected_count",
        "days_kyc_to_loan_sanction",
        "kyc_completed_before_loan",
    ),
    "guarantor": (
        "guarantor_count",
        "avg_guarantor_burden_tier",
        "total_contingent_liability",
        "guarantors_with_overdue",
        "has_circular_guarantee",
        "avg_active_guarantees_per_guar",
    ),
    "branch": (
        "branch_type",
        "branch_npa_rate",
        "branch_avg_sanctioned_amount",
        "branch_avg_repayment_rate",
        "branch_approval_rate",
        "branch_product_diversity",
    ),
    "history": (
        "ever_npa",
        "max_overdue_0_30",
        "max_overdue_31_60",
        "max_par30_amount",
        "max_par90_amount",
        "avg_installment_delay_days",
        "pct_ontime_installments",
        "prior_npa_loan_count",
        "max_overdue_amount_ever",
        "days_since_last_loan_closed",
        "avg_prior_loan_duration",
        "completed_loans_count",
    ),
}

DOMAIN_BY_FEATURE = {
    feature: domain
    for domain, features in FEATURES_BY_DOMAIN.items()
    for feature in features
}

FEATURES = tuple(DOMAIN_BY_FEATURE)

# Features not listed here are numeric.
CATEGORICAL_FEATURES = (
    "is_collateral_based",
    "gender",
    "occupation",
    "caste_category",
    "marital_status",
    "kyc_status",
    "branch_type",
)

# Counts and flags that are filled with 0 when there are no records. All other features stay null.
ZERO_FILL_FEATURES = (
    "prior_loan_count",
    "penalty_count",
    "recent_penalty_flag",
    "deposit_consistency_months",
    "last5_meetings_attendance",
    "max_consecutive_missed",
    "guarantor_count",
    "prior_npa_loan_count",
    "max_overdue_amount_ever",
    "completed_loans_count",
)


def get_numeric_features(columns: list[str]) -> list[str]:
    """Return the numeric features present in ``columns``, in catalog order."""
    return [
        name
        for name in FEATURES
        if name in columns and name not in CATEGORICAL_FEATURES
    ]


def get_categorical_features(columns: list[str]) -> list[str]:
    """Return the categorical features present in ``columns``, in catalog order."""
    return [name for name in CATEGORICAL_FEATURES if name in columns]
