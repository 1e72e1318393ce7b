"""Declared schemas of the source extracts.

Each extract is read with its schema instead of inferring one, so a drifting
source fails at the scan rather than deep inside a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(9, 6)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


BORROWERS = _schema(
    ("borrower_id", T.LongType()),
    ("name_masked", T.StringType()),
    ("phone_masked", T.StringType()),
    ("area", T.StringType()),
    ("city_tier", T.IntegerType()),
    ("segment", T.StringType()),
    ("risk_score", MONEY),
    ("channel", T.StringType()),
    ("registered_at", TS),
    ("updated_at", TS),
)

CREDIT_APPS = _schema(
    ("app_id", T.LongType()),
    ("borrower_id", T.LongType()),
    ("product", T.StringType()),
    ("status", T.StringType()),
    ("apply_amount", MONEY),
    ("credit_limit", MONEY),
    ("annual_rate", RATE),
    ("applied_at", TS),
    ("decided_at", TS),
    ("biz_date", T.DateType()),
    ("version", T.IntegerType()),
    ("updated_at", TS),
)

DRAW_REQUESTS = _schema(
    ("draw_id", T.StringType()),
    ("app_id", T.LongType()),
    ("borrower_id", T.LongType()),
    ("amount", MONEY),
    ("term_months", T.IntegerType()),
    ("status", T.StringType()),
    ("fail_reason", T.StringType()),
    ("merchant_id", T.StringType()),
    ("requested_at", TS),
    ("biz_date", T.DateType()),
    ("ingested_at", TS),
)

STATUS_CORE = _schema(
    ("app_id", T.LongType()),
    ("biz_date", T.DateType()),
    ("status", T.StringType()),
    ("amount", MONEY),
    ("snapshot_at", TS),
)

STATUS_MIRROR = _schema(
    ("app_id", T.LongType()),
    ("biz_date", T.DateType()),
    ("status_code", T.StringType()),
    ("amount", MONEY),
    ("synced_at", TS),
)

STATUS_CODES = _schema(
    ("src_system", T.StringType()),
    ("code", T.StringType()),
    ("std_status", T.StringType()),
    ("description", T.StringType()),
)

RISK_BANDS = _schema(
    ("risk_tier", T.StringType()),
    ("lo", T.IntegerType()),
    ("hi", T.IntegerType()),
    ("label", T.StringType()),
)

TARGET_LISTS = _schema(
    ("borrower_id", T.LongType()),
    ("list_id", T.StringType()),
    ("added_on", T.DateType()),
    ("removed_on", T.DateType()),
)

FLOW_EVENTS = _schema(
    ("event_id", T.LongType()),
    ("app_id", T.LongType()),
    ("borrower_id", T.LongType()),
    ("stage", T.StringType()),
    ("node", T.StringType()),
    ("event_at", TS),
    ("ingested_at", TS),
    ("error_code", T.StringType()),
    ("detail", T.StringType()),
)

RATE_QUOTES = _schema(
    ("quote_id", T.LongType()),
    ("borrower_id", T.LongType()),
    ("product", T.StringType()),
    ("annual_rate", RATE),
    ("quoted_at", TS),
    ("channel", T.StringType()),
)

LEGACY_CREDITS = _schema(
    ("credit_no", T.StringType()),
    ("cust_no", T.StringType()),
    ("prod_cd", T.StringType()),
    ("stat_cd", T.StringType()),
    ("amt", T.StringType()),
    ("rate", T.StringType()),
    ("apply_dt", T.StringType()),
    ("load_file", T.StringType()),
)

MIGRATED_CREDITS = _schema(
    ("app_id", T.LongType()),
    ("borrower_id", T.LongType()),
    ("product", T.StringType()),
    ("status", T.StringType()),
    ("apply_amount", MONEY),
    ("applied_at", TS),
    ("loaded_at", TS),
)

REPAYMENTS = _schema(
    ("repayment_id", T.LongType()),
    ("app_id", T.LongType()),
    ("due_date", T.DateType()),
    ("paid_at", TS),
    ("principal", MONEY),
    ("interest", MONEY),
    ("status", T.StringType()),
)

CLIENT_SESSIONS = _schema(
    ("session_id", T.LongType()),
    ("borrower_id", T.LongType()),
    ("started_at", TS),
    ("seconds", T.IntegerType()),
    ("screen", T.StringType()),
    ("device", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "borrowers": BORROWERS,
    "credit_apps": CREDIT_APPS,
    "draw_requests": DRAW_REQUESTS,
    "status_core": STATUS_CORE,
    "status_mirror": STATUS_MIRROR,
    "status_codes": STATUS_CODES,
    "risk_bands": RISK_BANDS,
    "target_lists": TARGET_LISTS,
    "flow_events": FLOW_EVENTS,
    "rate_quotes": RATE_QUOTES,
    "legacy_credits": LEGACY_CREDITS,
    "migrated_credits": MIGRATED_CREDITS,
    "repayments": REPAYMENTS,
    "client_sessions": CLIENT_SESSIONS,
}
