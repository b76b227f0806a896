"""Column expressions used across the jobs. All are native Spark expressions (no Python UDF)."""

from reportburst.functions.formatting import (
    format_cell, format_kpi, html_escape, is_percent_name, plain_double, safe_pct, title_label,
    title_text,
)
from reportburst.functions.stamps import (
    RunStamps, attachment_name, delivery_id, error_text, iso_timestamp, subject_line,
)
