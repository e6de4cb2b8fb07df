"""Specs for the tables in the landing directory."""

from __future__ import annotations

from daybook.sources.spec import Field, TableSpec

HOLIDAY = TableSpec(
    "holiday",
    (
        Field("holiday_key", "string", required=True, max_length=18),
        Field("actual_date", "timestamp_ntz", required=True),
        Field("observed_date", "timestamp_ntz", required=True),
        Field("description", "string", max_length=32),
        Field("created_date", "timestamp_ntz", required=True),
        Field("modified_date", "timestamp_ntz"),
    ),
    key=("holiday_key",),
)

CALENDAR_REQUEST = TableSpec(
    "calendar_request",
    (
        Field("request_id", "bigint", required=True),
        Field("source_system_id", "bigint"),
        Field("start_date", "date"),
        Field("end_date", "date"),
        Field("fiscal_start_date", "date"),
    ),
    key=("request_id",),
)

SOURCE_SYSTEM = TableSpec(
    "source_system",
    (
        Field("source_system_id", "bigint", required=True),
        Field("system_name", "string", max_length=32),
        Field("system_version", "string", max_length=16),
        Field("system_type", "string", max_length=32),
        Field("external_schema", "string", max_length=16),
        Field("is_production", "boolean", required=True),
    ),
    key=("source_system_id",),
)

SOURCE_SYSTEM_STAGE = SOURCE_SYSTEM.derive("source_system_stage")

SOURCE_SYSTEM_FEED = TableSpec(
    "source_system_feed",
    (
        Field("change_id", "bigint", required=True),
        *SOURCE_SYSTEM.fields,
        Field("staged_at", "timestamp_ntz", required=True),
    ),
    key=("change_id",),
)

STAGE_RECORD = TableSpec(
    "stage_record",
    (
        Field("record_id", "bigint", required=True),
        Field("source_system_id", "bigint"),
        Field("account_id", "bigint"),
        Field("opened_utc", "timestamp_ntz"),
        Field("closed_utc", "timestamp_ntz"),
        Field("timezone_name", "string"),
        Field("visit_local", "timestamp_ntz"),
        Field("posting_date", "date"),
        Field("amount", "decimal(12,2)"),
        Field("modified_ms", "bigint"),
        Field("loaded_at", "timestamp_ntz", required=True),
    ),
    key=("record_id", "loaded_at"),
)

STAGE_EXTRACT = TableSpec(
    "stage_extract",
    (
        Field("line_id", "bigint", required=True),
        Field("source_system_id", "bigint"),
        Field("document_no", "string"),
        Field("modified_ms", "string"),
        Field("posting_date", "string"),
        Field("amount", "string"),
        Field("note", "string"),
        Field("received_at", "timestamp_ntz", required=True),
    ),
    key=("line_id",),
)

# Here and in the log tables, a _time column holds milliseconds since midnight of its _date column.
ETL_BATCH = TableSpec(
    "etl_batch",
    (
        Field("batch_id", "string", required=True),
        Field("batch_start_date", "date", required=True),
        Field("batch_start_time", "int", required=True),
    ),
    key=("batch_id",),
)

ETL_ERROR = TableSpec(
    "etl_error",
    (
        Field("error_id", "bigint", required=True),
        Field("raised_at", "timestamp_ntz", required=True),
        Field("script_name", "string"),
        Field("custom_message", "string"),
        Field("has_batch_id", "boolean"),
        Field("error_number", "int"),
        Field("error_severity", "int"),
        Field("error_state", "int"),
        Field("error_procedure", "string"),
        Field("error_line", "int"),
        Field("error_message", "string"),
    ),
    key=("error_id",),
)

ETL_LOG = TableSpec(
    "etl_log",
    (
        Field("log_id", "bigint", required=True),
        Field("batch_id", "string"),
        Field("error_level", "int"),
        Field("script_name", "string", max_length=256),
        Field("custom_message", "string", max_length=1000),
        Field("message", "string"),
        Field("log_created_date", "date", required=True),
        Field("log_created_time", "int", required=True),
    ),
    key=("log_id",),
)

ETL_LOG_HISTORY = ETL_LOG.derive("etl_log_history")

ORDERS = TableSpec(
    "orders",
    (
        Field("o_orderkey", "bigint", required=True),
        Field("o_custkey", "bigint"),
        Field("o_orderstatus", "string"),
        Field("o_totalprice", "double"),
        Field("o_orderdate", "timestamp_ntz"),
        Field("o_orderpriority", "string"),
    ),
    key=("o_orderkey",),
)

LINEITEM = TableSpec(
    "lineitem",
    (
        Field("l_orderkey", "bigint", required=True),
        Field("l_partkey", "bigint"),
        Field("l_suppkey", "bigint"),
        Field("l_linenumber", "int"),
        Field("l_quantity", "double"),
        Field("l_extendedprice", "double"),
        Field("l_discount", "double"),
        Field("l_tax", "double"),
        Field("l_returnflag", "string"),
        Field("l_linestatus", "string"),
        Field("l_shipdate", "timestamp_ntz"),
    ),
    key=("l_orderkey", "l_linenumber"),
)

EVENTS = TableSpec(
    "events",
    (
        Field("event_id", "bigint", required=True),
        Field("ts", "timestamp_ntz"),
        Field("user_id", "bigint"),
        Field("event_type", "string"),
        Field("value", "double"),
        Field("props", "string"),
    ),
)

LOAD_TABLES = (
    HOLIDAY,
    CALENDAR_REQUEST,
    SOURCE_SYSTEM,
    SOURCE_SYSTEM_STAGE,
    SOURCE_SYSTEM_FEED,
    STAGE_RECORD,
    STAGE_EXTRACT,
    ETL_BATCH,
    ETL_ERROR,
    ETL_LOG,
    ETL_LOG_HISTORY,
)

LANDED_TABLES = (*LOAD_TABLES, ORDERS, LINEITEM, EVENTS)
