"""Declared schemas of the five tables, columns in table order."""

from __future__ import annotations

from pyspark.sql import types as T

RECIPIENT_CONFIG = T.StructType([
    T.StructField("recipient_id", T.LongType()),
    T.StructField("recipient_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("filter_column", T.StringType()),
    T.StructField("filter_value", T.StringType()),
    T.StructField("filters", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PORTFOLIO_DATA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("portfolio_type", T.StringType()),
    T.StructField("total_cases", T.IntegerType()),
    T.StructField("total_outstanding_eur", T.DoubleType()),
    T.StructField("collected_eur", T.DoubleType()),
    T.StructField("collection_rate", T.DoubleType()),
    T.StructField("avg_days_to_collect", T.IntegerType()),
    T.StructField("month_date", T.DateType()),
])

COLLECTION_REPORT = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("month_date", T.DateType()),
    T.StructField("new_cases", T.IntegerType()),
    T.StructField("closed_cases", T.IntegerType()),
    T.StructField("total_collected_eur", T.DoubleType()),
    T.StructField("recovery_rate", T.DoubleType()),
    T.StructField("avg_resolution_days", T.IntegerType()),
    T.StructField("top_performer", T.StringType()),
])

DELIVERY_AUDIT_LOG = T.StructType([
    T.StructField("delivery_id", T.StringType()),
    T.StructField("recipient_id", T.LongType()),
    T.StructField("recipient_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("region_filter", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("row_count", T.IntegerType()),
    T.StructField("file_size_bytes", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("execution_duration_ms", T.IntegerType()),
])

RECIPIENT_REQUESTS = T.StructType([
    T.StructField("request_seq", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("recipient_id", T.LongType()),
    T.StructField("recipient_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("report_type", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("filters", T.StringType()),
    T.StructField("filter_column", T.StringType()),
    T.StructField("filter_value", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "recipient_config": RECIPIENT_CONFIG,
    "portfolio_data": PORTFOLIO_DATA,
    "collection_report": COLLECTION_REPORT,
    "delivery_audit_log": DELIVERY_AUDIT_LOG,
    "recipient_requests": RECIPIENT_REQUESTS,
}

# Columns the loader requires to be non-NULL before a row may enter a typed table.
REQUIRED = {
    "recipient_config": ["recipient_id", "recipient_name", "email", "company", "region",
                         "report_type", "format", "is_active"],
    "portfolio_data": [f.name for f in PORTFOLIO_DATA.fields],
    "collection_report": [f.name for f in COLLECTION_REPORT.fields],
    "delivery_audit_log": ["delivery_id", "recipient_id", "recipient_name", "email",
                           "report_type", "format", "status", "delivered_at"],
}

# Table comments carried into CREATE TABLE.
COMMENTS = {
    "recipient_config": "One row per recipient, report, filter and delivery format",
    "portfolio_data": "Portfolio facts by region, client, portfolio type and month",
    "collection_report": "Collection facts by region and month",
    "delivery_audit_log": "Append-only log: one row per delivery attempt",
}

# Column comments carried into CREATE TABLE; a column means the same in every table.
COLUMN_COMMENTS = {
    "recipient_id": "Id of the recipient",
    "recipient_name": "Name shown in the report",
    "email": "Address that reports are sent to",
    "company": "Business unit of the recipient",
    "region": "Region that the row belongs to",
    "report_type": "Name of the report",
    "filter_column": "Column that the report is filtered by",
    "filter_value": "Value that the filter column must equal",
    "filters": "Further conditions as a JSON list",
    "format": "Format of the delivery: PDF, CSV or Excel",
    "is_active": "Whether reports are sent at present",
    "updated_at": "Time of the last change",
    "client_name": "Client or debtor segment",
    "portfolio_type": "Class of the portfolio",
    "total_cases": "Number of cases",
    "total_outstanding_eur": "Outstanding balance in euros",
    "collected_eur": "Amount collected in euros",
    "collection_rate": "Collected share of the balance",
    "avg_days_to_collect": "Average days until a case is collected",
    "month_date": "First day of the reporting month",
    "new_cases": "Cases opened in the month",
    "closed_cases": "Cases closed in the month",
    "total_collected_eur": "Amount collected in the month in euros",
    "recovery_rate": "Recovered share of the balance",
    "avg_resolution_days": "Average days until a case is closed",
    "top_performer": "Agent with the best result of the month",
    "delivery_id": "Id of the delivery attempt",
    "region_filter": "Filter value that the report was built with",
    "row_count": "Rows in the report",
    "file_size_bytes": "Size of the body and its attachment",
    "status": "Outcome of the attempt",
    "error_message": "Reason for a failure",
    "delivered_at": "Time of the attempt",
    "execution_duration_ms": "Milliseconds that sending took",
}

# Values that new rows get where none is given.
DEFAULTS = {("recipient_config", "is_active"): "true", ("recipient_config", "updated_at"): "localtimestamp()"}


def columns(name: str) -> list[str]:
    return [f.name for f in SCHEMAS[name].fields]
