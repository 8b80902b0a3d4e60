"""Declared schemas of the input extracts and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
TS = T.TimestampNTZType()
D = T.DateType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INPUT_SCHEMAS: dict[str, T.StructType] = {
    "mail_events": _struct(
        ("event_id", L), ("user_id", L), ("list_id", L), ("campaign_id", L),
        ("probe_id", I), ("event_ts", TS), ("logged_ts", TS), ("agent", S),
    ),
    "subscribers": _struct(
        ("user_id", L), ("email", S), ("list_id", L), ("state", I), ("created_ts", TS),
    ),
    "subscriber_locales": _struct(
        ("user_id", L), ("locale_id", I), ("country_id", I), ("updated_ts", TS),
    ),
    "optin_prefs": _struct(("user_id", L), ("pref_id", I), ("opted_ts", TS)),
    "view_totals": _struct(
        ("user_id", L), ("mails_viewed", I), ("window_days", I), ("refreshed_ts", TS),
    ),
    "customer_accounts": _struct(
        ("user_id", L), ("country_id", I), ("account_no", S), ("updated_ts", TS),
    ),
    "segment_targets": _struct(("user_id", L), ("segment1_count", I), ("updated_ts", TS)),
    "campaigns": _struct(
        ("campaign_id", L), ("list_id", L), ("name", S), ("kind", S),
        ("created_ts", TS), ("run_ts", TS),
    ),
    "mailing_lists": _struct(
        ("list_id", L), ("table_name", S), ("sub_code", S), ("created_ts", TS),
    ),
    "trigger_requests": _struct(
        ("request_id", L), ("campaign_id", L), ("start_date", D), ("mode", S),
        ("start_hour", I), ("end_hour", I), ("requested_ts", TS),
    ),
}

PROFILE_COLUMNS = [
    "user_id", "list_id", "locale_id", "preferred_weekday", "preferred_hour",
    "best_hour", "has_default", "created_ts", "modified_ts",
]

PROFILE_SCHEMA = _struct(
    ("user_id", L), ("list_id", L), ("locale_id", I), ("preferred_weekday", I),
    ("preferred_hour", I), ("best_hour", I), ("has_default", B),
    ("created_ts", TS), ("modified_ts", TS),
)

CELL_COLUMNS = ["user_id", "list_id", "weekday", "hour", "opens"]

STORED_CELL_SCHEMA = _struct(
    ("user_id", L), ("list_id", L), ("weekday", I), ("hour", I), ("opens", L),
    ("created_ts", TS), ("modified_ts", TS),
)

TRIGGER_COLUMNS = [
    "campaign_id", "start_ts", "weekday", "hour", "enabled", "req_confirm", "state", "payload",
]

TRIGGER_SCHEMA = _struct(
    ("campaign_id", L), ("start_ts", TS), ("weekday", I), ("hour", I), ("enabled", I),
    ("req_confirm", I), ("state", I), ("payload", S),
)
