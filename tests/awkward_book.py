"""Generate a random loan book that violates every data quality expectation except ID uniqueness.

All data is synthetic, including the identity numbers and malformed dates.
"""

import random
from datetime import timedelta

from pyspark.sql.types import DataType

from creditloom.settings import DEFAULT_AS_OF
from creditloom.sources.schemas import (
    BOOLEAN,
    ID,
    TIMESTAMP_NTZ,
    FOREIGN_KEYS,
    DOUBLE,
    SCHEMAS,
    STRING,
    INTEGER,
)

ROW_COUNTS = {
    "members": 60,
    "loan_accounts": 220,
    "loan_installments": 900,
    "loan_ageing_snapshot": 500,
    "savings_accounts": 90,
    "savings_transactions": 2500,
    "penalty_applied": 100,
    "meeting_records": 160,
    "attendance_records": 2000,
    "kyc_submissions": 150,
    "loan_guarantors": 300,
    "guarantor_exposure_snapshots": 400,
}

VALUE_CHOICES = {
    "status": [
        "CLOSED",
        "closed",
        "CLOSED ",
        "ACTIVE",
        "Active",
        "REJECTED",
        "rejected",
        "",
    ],
    "npa_classification": ["standard"] * 12 + ["Standard", "standard ", "loss"],
    "guarantor_burden_tier": ["LOW", "medium", "High", "VERY_HIGH", "HIGH ", "UNRATED"],
    "occupation": [
        "tailor",
        "Tailor",
        "agri. `worker`",
        "café",
        "बुनकर",
        "",
        "𝒜",
        "ｚ",
    ],
    "date_of_birth": [
        "1980-05-02",
        " 1975-12-31 ",
        "1980-05-02 00:00:00+05:30",
        "1991-04-07T02:30:00Z",
        "2030-01-01 23:59:59-18:00",
        "1981-02-29",
        "9999-12-31",
        "about 40",
        "",
    ],
    "present": [0, 0, 0, 0, 0, 0, 1, 1, 2, -1],
    "installment_number": [1, 1, 2, 3],
}

# Days before the extract date, spaced to fall on and around the 5-, 90- and 180-day boundaries.
# Day 114 is the start of daylight saving time in New York.
DAYS_AGO = [
    -40,
    0,
    5,
    6,
    30,
    35,
    90,
    95,
    114,
    120,
    180,
    181,
    185,
    210,
    270,
    275,
    360,
    450,
    2500,
]
TIMES_OF_DAY = [timedelta(0)] * 3 + [
    timedelta(microseconds=1),
    timedelta(microseconds=-1),
    timedelta(hours=2, minutes=30),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all tables, skewing about a third of each foreign key to one parent."""
    rng = random.Random(seed)
    parent_tables = {
        (fk.child_table, fk.child_column): fk.parent_table for fk in FOREIGN_KEYS
    }

    def generate_value(table: str, column: str, data_type: DataType):
        if rng.random() < 0.08:
            return None
        if column in VALUE_CHOICES:
            return rng.choice(VALUE_CHOICES[column])
        if data_type == ID:
            parent_count = (
                ROW_COUNTS[parent_tables[table, column]]
                if (table, column) in parent_tables
                else 5
            )
            return 0 if rng.random() < 1 / 3 else rng.randrange(-2, parent_count + 3)
        if data_type == TIMESTAMP_NTZ:
            return (
                DEFAULT_AS_OF
                - timedelta(rng.choice(DAYS_AGO))
                + rng.choice(TIMES_OF_DAY)
            )
        if data_type == DOUBLE:
            return float(rng.choice([0, 500, -37, *rng.sample(range(90_000), 5)]))
        choices_by_type = {
            INTEGER: [0, 1, 2, 7],
            BOOLEAN: [False, True],
            STRING: ["a", "A", "a ", "b"],
        }
        return rng.choice(choices_by_type.get(data_type, [[], ["one", "two"]]))

    tables = {}
    for name, schema in SCHEMAS.items():
        rows = [
            {
                field.name: generate_value(name, field.name, field.dataType)
                for field in schema
            }
            for _ in range(ROW_COUNTS[name])
        ]
        rows += rng.choices(rows, k=len(rows) // 10)
        if "id" in schema.names:
            rows = [
                {**row, "id": row_id}
                for row_id, row in enumerate(rows)
                if row_id % 29 != 3
            ]
        tables[name] = rng.sample(rows, len(rows))
    return tables
