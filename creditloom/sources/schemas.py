"""Schemas and foreign keys of the loan book tables.

Where a table has an ``id``, it is unique and non-null. All other columns are nullable, foreign
keys may reference purged rows, and tables without an ``id`` may contain duplicate rows.
Timestamps are UTC.
"""

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "members": _build_schema(
        id=ID,
        group_id=ID,
        gender=STRING,
        occupation=STRING,
        caste_category=STRING,
        marital_status=STRING,
        aadhar_number=STRING,
        status=STRING,
        date_of_birth=STRING,
        created_at=TIMESTAMP_NTZ,
    ),
    "loan_accounts": _build_schema(
        id=ID,
        member_id=ID,
        branch_id=ID,
        loan_product_id=ID,
        loan_cycle=INTEGER,
        loan_number=STRING,
        sanctioned_amount=DOUBLE,
        interest_rate=DOUBLE,
        outstanding_principal=DOUBLE,
        disbursed_at=TIMESTAMP_NTZ,
        status=STRING,
        purpose=STRING,
        num_installments=INTEGER,
        repayment_frequency=STRING,
        processing_fee=DOUBLE,
        insurance_fee=DOUBLE,
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
        emi_calculation_method=STRING,
        outstanding_interest=DOUBLE,
        is_collateral_based=BOOLEAN,
        collateral_value=DOUBLE,
        collateral_proof_urls=ArrayType(STRING),
        repayment_start_date=TIMESTAMP_NTZ,
        principal_per_installment=DOUBLE,
        interest_per_installment=DOUBLE,
        collection_frequency_cd=STRING,
        roi_tier_1_rate=DOUBLE,
        min_loan_amount=DOUBLE,
        max_loan_amount=DOUBLE,
        thrift_eligibility_multiplier=DOUBLE,
        repayment_due_day=INTEGER,
        branch_type=STRING,
    ),
    "loan_installments": _build_schema(
        id=ID,
        loan_id=ID,
        installment_number=INTEGER,
        due_date=TIMESTAMP_NTZ,
        principal_amount=DOUBLE,
        interest_amount=DOUBLE,
        total_due=DOUBLE,
        principal_paid=DOUBLE,
        interest_paid=DOUBLE,
        paid_at=TIMESTAMP_NTZ,
        status=STRING,
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
        penalty_paid=DOUBLE,
        closing_voucher_id=ID,
    ),
    "loan_ageing_snapshot": _build_schema(
        loan_account_id=ID,
        member_id=ID,
        branch_id=ID,
        snapshot_date=TIMESTAMP_NTZ,
        npa_classification=STRING,
        overdue_0_30=DOUBLE,
        overdue_31_60=DOUBLE,
        overdue_61_90=DOUBLE,
        overdue_91_180=DOUBLE,
        overdue_181_365=DOUBLE,
        overdue_365_plus=DOUBLE,
        par_30_amount=DOUBLE,
        par_90_amount=DOUBLE,
    ),
    "savings_accounts": _build_schema(
        id=ID, member_id=ID, balance=DOUBLE, opening_date=TIMESTAMP_NTZ
    ),
    "savings_transactions": _build_schema(
        savings_account_id=ID, fin_st_dt=TIMESTAMP_NTZ, sav_cr=DOUBLE, sav_dr=DOUBLE
    ),
    "penalty_applied": _build_schema(id=ID, member_id=ID, cycle_month=TIMESTAMP_NTZ),
    "meeting_records": _build_schema(id=ID, group_id=ID, meeting_date=TIMESTAMP_NTZ),
    "attendance_records": _build_schema(member_id=ID, meeting_id=ID, present=INTEGER),
    "kyc_submissions": _build_schema(
        id=ID,
        member_id=ID,
        status=STRING,
        created_at=TIMESTAMP_NTZ,
        reviewed_at=TIMESTAMP_NTZ,
    ),
    "loan_guarantors": _build_schema(id=ID, loan_account_id=ID, guarantor_member_id=ID),
    "guarantor_exposure_snapshots": _build_schema(
        guarantor_member_id=ID,
        snapshot_date=TIMESTAMP_NTZ,
        active_guarantee_count=INTEGER,
        borrowers_overdue_count=INTEGER,
        circular_guarantee_flag=BOOLEAN,
        guarantor_burden_tier=STRING,
        contingent_principal=DOUBLE,
    ),
}


class ForeignKey(NamedTuple):
    """A child table column that references the ``id`` of a parent table."""

    child_table: str
    child_column: str
    parent_table: str


FOREIGN_KEYS = (
    ForeignKey("loan_accounts", "member_id", "members"),
    ForeignKey("savings_accounts", "member_id", "members"),
    ForeignKey("attendance_records", "member_id", "members"),
    ForeignKey("kyc_submissions", "member_id", "members"),
    ForeignKey("penalty_applied", "member_id", "members"),
    ForeignKey("loan_ageing_snapshot", "member_id", "members"),
    ForeignKey("loan_guarantors", "guarantor_member_id", "members"),
    ForeignKey("guarantor_exposure_snapshots", "guarantor_member_id", "members"),
    ForeignKey("loan_installments", "loan_id", "loan_accounts"),
    ForeignKey("loan_guarantors", "loan_account_id", "loan_accounts"),
    ForeignKey("loan_ageing_snapshot", "loan_account_id", "loan_accounts"),
    ForeignKey("savings_transactions", "savings_account_id", "savings_accounts"),
    ForeignKey("attendance_records", "meeting_id", "meeting_records"),
)


class IncompleteSourceError(ValueError):
    """Raised when the source is missing a required table or column."""


def require_columns(
    table_name: str, actual: list[str], required: list[str], message_suffix: str = ""
) -> None:
    """Raise if any ``required`` column is missing from ``actual`` (case-insensitive)."""
    present = {column.lower() for column in actual}
    missing = [column for column in required if column.lower() not in present]
    if missing:
        missing_names = ", ".join(missing)
        raise IncompleteSourceError(
            f"Table {table_name} lacks the column(s) {missing_names}{message_suffix}."
        )
