"""Declared schemas of the eleven lending source tables.

Money columns hold hundredths of the currency unit. Timestamps carry no zone
(``TIMESTAMP_NTZ``). All columns are nullable: the sources are raw and dirty.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "credit_applications": _schema(
        ("application_id", _L),
        ("user_id", _L),
        ("created_at", _TS),
        ("sub_business_type", _I),
        ("business_type", _I),
        ("state", _I),
        ("credit_type", _I),
        ("auth_channel", _I),
    ),
    "credit_limits": _schema(
        ("user_id", _L),
        ("base_auth_at", _TS),
        ("credit_limit_cents", _L),
    ),
    "credit_grants": _schema(
        ("user_id", _L),
        ("auth_at", _TS),
        ("credit_limit_cents", _L),
    ),
    "user_profiles": _schema(
        ("user_id", _L),
        ("manager_id", _L),
        ("user_type", _I),
        ("base_auth_at", _TS),
        ("base_auth_date", _D),
        ("auth_date", _D),
        ("used_credit_cents", _L),
        ("credit_limit_cents", _L),
        ("business", _S),
        ("district", _S),
        ("center", _S),
        ("company_group", _S),
        ("company", _S),
        ("area", _S),
    ),
    "user_managers": _schema(
        ("user_id", _L),
        ("manager_id", _L),
    ),
    "managers": _schema(
        ("manager_id", _L),
        ("manager_name", _S),
        ("employed", _I),
        ("department", _S),
        ("district", _S),
        ("center", _S),
        ("hire_date", _D),
    ),
    "user_regions": _schema(
        ("region_user_id", _L),
        ("business", _S),
        ("district", _S),
        ("center", _S),
    ),
    "loan_orders": _schema(
        ("order_id", _L),
        ("user_id", _L),
        ("created_at", _TS),
        ("total_amount", _L),
        ("state", _I),
        ("product_id", _I),
    ),
    "repayments": _schema(
        ("user_id", _L),
        ("order_id", _L),
        ("installment_no", _I),
        ("created_at", _TS),
        ("due_date", _D),
        ("principal_cents", _L),
        ("outstanding_cents", _L),
        ("days_overdue", _I),
        ("repaid_days_overdue", _I),
    ),
    "order_snapshots": _schema(
        ("order_id", _L),
        ("user_id", _L),
        ("snapshot_date", _D),
        ("account_date", _D),
        ("order_type", _I),
        ("principal_cents", _L),
        ("outstanding_cents", _L),
        ("days_overdue", _I),
        ("next_due_date", _D),
    ),
    "decision_logs": _schema(
        ("record_id", _L),
        ("user_id", _L),
        ("log_date", _D),
        ("logged_at", _TS),
        ("scene", _I),
        ("payload", _S),
    ),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)
