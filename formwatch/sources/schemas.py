"""Schemas of the raw inputs, the silver tables and the audit tables."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DateType(), T.TimestampType()
I, L, DBL, B = T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(fields, nullable_except=()) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in nullable_except) for n, t in fields])


# Raw insider-transaction file: every value is read as text, header names as they come.
RAW_INSIDER_COLUMNS = [
    "cik", "company_name", "filing_date", "transaction_date", "transaction_shares",
    "transaction_price", "transaction_code", "acquired_disposed_code", "shares_owned_after",
    "ownership_form", "confidence_score", "deemed_execution_date",
]
RAW_INSIDER_TEXT_SCHEMA = _struct([(c, S) for c in RAW_INSIDER_COLUMNS])
RAW_INSIDER_SCHEMA = _struct([(c, S) for c in RAW_INSIDER_COLUMNS]
                             + [("source_file", S), ("ingest_time", TS)])

# The raw insider header does not describe its content: raw header -> column it holds.
INSIDER_REALIGNMENT = {
    "cik": "cik",
    "company_name": "company_name",
    "filing_date": "filing_date",
    "transaction_date": "insider_name",
    "transaction_shares": "security_title",
    "transaction_price": "transaction_date",
    "transaction_code": "shares",
    "acquired_disposed_code": "price_per_share",
    "shares_owned_after": "transaction_code",
    "ownership_form": "acquired_disposed",
    "confidence_score": "shares_after_transaction",
    "deemed_execution_date": "confidence_score",
}

TRADE_SCHEMA = _struct([
    ("cik", S), ("company_name", S), ("filing_date", D), ("insider_name", S),
    ("security_title", S), ("transaction_date", D), ("shares", L), ("price_per_share", DBL),
    ("transaction_code", S), ("acquired_disposed", S), ("shares_after_transaction", DBL),
    ("confidence_score", I),
])
TRADE_COLUMNS = TRADE_SCHEMA.fieldNames()

RAW_HOLDING_SCHEMA = _struct([
    ("cik", S), ("company_name", S), ("filing_date", S), ("issuer_name", S),
    ("security_class", S), ("cusip", S), ("market_value", DBL), ("shares_amount", L),
    ("shares_type", S), ("conviction_score", I), ("ingest_time", TS),
])

# Positions with the quarter they are reported for; a line's number tells copies apart.
QUARTERLY_POSITION_SCHEMA = T.StructType([T.StructField("line_id", L), T.StructField("quarter_date", D),
                                          *RAW_HOLDING_SCHEMA.fields])

HOLDING_SCHEMA = _struct([
    ("cik", S), ("company_name", S), ("filing_date", D), ("issuer_name", S),
    ("security_class", S), ("cusip", S), ("market_value", DBL), ("shares_amount", L),
    ("shares_type", S), ("conviction_score", I),
])
HOLDING_COLUMNS = HOLDING_SCHEMA.fieldNames()

TASK_EVENT_SCHEMA = _struct([
    ("seq", L), ("run_id", S), ("task_name", S), ("task_type", S), ("execution_order", I),
    ("attempt", I), ("status", S), ("event_time", TS), ("rows_processed", L),
    ("rows_inserted", L), ("rows_updated", L), ("error_type", S), ("error_message", S),
    ("stack_trace", S),
])

JOB_RUN_SCHEMA = _struct([
    ("run_id", S), ("execution_date", D), ("environment", S), ("run_mode", S),
    ("triggered_by", S), ("start_time", TS), ("end_time", TS),
])

CHECK_HISTORY_SCHEMA = _struct([
    ("run_id", S), ("table_name", S), ("check_name", S), ("check_type", S),
    ("expected_value", S), ("actual_value", S), ("status", S), ("message", S),
    ("execution_date", D), ("created_at", TS),
])

REPAIR_LOG_SCHEMA = _struct([
    ("original_run_id", S), ("original_task_name", S), ("repair_type", S),
    ("rows_reprocessed", L), ("attempted_at", TS), ("completed_at", TS), ("notes", S),
])

LOAD_MARK_SCHEMA = _struct([
    ("source_table", S), ("target_table", S), ("last_processed_date", D),
    ("last_processed_timestamp", TS), ("row_count", L), ("updated_at", TS),
])

# Run audit table: fixed schema; run_id and execution_date are required.
PIPELINE_RUN_SCHEMA = _struct([
    ("run_id", S), ("execution_date", D), ("environment", S), ("run_mode", S),
    ("total_tasks", I), ("successful_tasks", I), ("failed_tasks", I), ("skipped_tasks", I),
    ("status", S), ("start_time", TS), ("end_time", TS), ("duration_seconds", L),
    ("error_summary", S), ("created_at", TS), ("updated_at", TS),
], nullable_except=("run_id", "execution_date"))

# Result rows of every data-quality check.
CHECK_RESULT_SCHEMA = _struct([
    ("table_name", S), ("check_name", S), ("status", S), ("expected", S), ("actual", S),
    ("message", S), ("severity", S),
])
CHECK_RESULT_COLUMNS = CHECK_RESULT_SCHEMA.fieldNames()

# Input tables by name.
RAW_TABLE_SCHEMAS = {
    "insider_filings": RAW_INSIDER_SCHEMA,
    "holding_reports": RAW_HOLDING_SCHEMA,
    "task_events": TASK_EVENT_SCHEMA,
    "job_runs": JOB_RUN_SCHEMA,
    "check_results": CHECK_HISTORY_SCHEMA,
    "repair_log": REPAIR_LOG_SCHEMA,
    "load_marks": LOAD_MARK_SCHEMA,
}
