"""Declared schemas of the source tables and their key columns."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
RATE = T.DecimalType(9, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "teams": _schema(
        ("team_id", T.IntegerType()),
        ("team", T.StringType()),
        ("target_slot", T.IntegerType()),
        ("in_implementation", T.BooleanType()),
    ),
    "codes": _schema(
        ("domain", T.StringType()),
        ("code", T.IntegerType()),
        ("label", T.StringType()),
    ),
    "vat_rates": _schema(
        ("rate_id", T.IntegerType()),
        ("rate", RATE),
        ("valid_from", T.DateType()),
    ),
    "monthly_targets": _schema(
        ("year", T.IntegerType()),
        ("month", T.IntegerType()),
        *[(f"target_{n}", MONEY) for n in (1, 2, 3, 4, 5, 6, 7, 8, 10)],
    ),
    "workers": _schema(
        ("worker_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("active", T.BooleanType()),
        ("digest_teams", T.StringType()),
    ),
    "accounts": _schema(
        ("customer_id", T.LongType()),
        ("customer_name", T.StringType()),
        ("team_id", T.IntegerType()),
        ("status", T.IntegerType()),
        ("closed_on", T.DateType()),
    ),
    "agreements": _schema(
        ("agreement_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("started_at", TS),
        ("kind_id", T.IntegerType()),
        ("method_id", T.IntegerType()),
        ("monthly_fee", MONEY),
        ("currency", T.StringType()),
        ("finished", T.BooleanType()),
        ("eom_terms", T.BooleanType()),
        ("credit_days", T.IntegerType()),
        ("bonus_from", TS),
        ("bonus_to", TS),
        ("term_months", T.IntegerType()),
        ("hurdle_pct", RATE),
        ("bonus_rate", T.StringType()),
    ),
    "instalments": _schema(
        ("instalment_id", T.LongType()),
        ("agreement_id", T.LongType()),
        ("seq_no", T.IntegerType()),
        ("amount", MONEY),
        ("paid", MONEY),
        ("billed_at", TS),
        ("paid_at", TS),
        ("invoiced_at", TS),
        ("savings", MONEY),
        ("remark", T.StringType()),
    ),
    "receipts": _schema(
        ("receipt_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("team_id", T.IntegerType()),
        ("paid_at", TS),
        ("entered_at", TS),
        ("team_fee", MONEY),
        ("collection_fee", MONEY),
    ),
    "follow_ups": _schema(
        ("customer_id", T.LongType()),
        ("follow_up_at", TS),
        ("expected_collection", MONEY),
        ("expected_team", MONEY),
        ("notes", T.StringType()),
    ),
    "legal_cases": _schema(
        ("customer_id", T.LongType()),
        ("finished", T.BooleanType()),
        ("opened_on", T.DateType()),
    ),
    "feedback": _schema(
        ("row_id", T.LongType()),
        ("customer_name", T.StringType()),
        ("worker", T.StringType()),
        ("worker_comment", T.StringType()),
        ("manager", T.StringType()),
        ("manager_comment", T.StringType()),
        ("action_date", T.DateType()),
        ("source_file", T.StringType()),
    ),
}

# Columns that must be filled for a row to be usable, per table.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "teams": ("team_id",),
    "codes": ("code",),
    "vat_rates": ("rate_id",),
    "monthly_targets": ("year", "month"),
    "workers": ("worker_id",),
    "accounts": ("customer_id",),
    "agreements": ("agreement_id",),
    "instalments": ("instalment_id", "agreement_id"),
    "receipts": ("receipt_id", "customer_id"),
    "follow_ups": ("customer_id",),
    "legal_cases": ("customer_id",),
    "feedback": ("row_id",),
}
