"""Run stamps and the per-delivery text fields derived from them.

One ``run_ts`` is passed to the whole run, so every field of a run carries the same time.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from reportburst.functions.formatting import title_label

# English month names, January to December, for dates shown in reports and subjects.
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August",
          "September", "October", "November", "December"]


@dataclass(frozen=True)
class RunStamps:
    """The texts a run derives from its timestamp."""

    run_ts: datetime

    @property
    def long_date(self) -> str:          # header date, 'January 04, 2027'
        return f"{MONTHS[self.run_ts.month - 1]} {self.run_ts.day:02d}, {self.run_ts.year}"

    @property
    def month_year(self) -> str:         # subject, 'January 2027'
        return f"{MONTHS[self.run_ts.month - 1]} {self.run_ts.year}"

    @property
    def day(self) -> str:                # file names, '20270104'
        return self.run_ts.strftime("%Y%m%d")

    @property
    def second(self) -> str:             # delivery ids, '20270104070000'
        return self.run_ts.strftime("%Y%m%d%H%M%S")

    @property
    def ts(self) -> Column:              # audit rows
        return F.lit(self.run_ts).cast("timestamp_ntz")


def _shown(value: Column) -> Column:
    """A value interpolated into text; NULL reads as 'None'."""
    return F.coalesce(value, F.lit("None"))


def subject_line(report_type: Column, filter_value: Column, stamps: RunStamps) -> Column:
    """'<Report Label> — <filter value> — <Month Year>' with em dashes."""
    return F.concat(title_label(report_type), F.lit(" — "), _shown(filter_value),
                    F.lit(" — "), F.lit(stamps.month_year))


def attachment_name(report_type: Column, filter_value: Column, fmt: Column, stamps: RunStamps) -> Column:
    """'<report_type>_<filter_value>_<yyyyMMdd>.csv|.xlsx' for exactly 'CSV' or 'Excel', else NULL.

    Slashes, backslashes and control characters are removed so the name is a plain file name.
    """
    ext = F.when(fmt == "CSV", F.lit(".csv")).when(fmt == "Excel", F.lit(".xlsx"))
    name = F.concat(report_type, F.lit("_"), _shown(filter_value), F.lit("_" + stamps.day), ext)
    return F.regexp_replace(name, r"[/\\\x00-\x1F\x7F]", "")


def delivery_id(recipient_id: Column, stamps: RunStamps) -> Column:
    """'DEL-<yyyyMMddHHmmss>-<recipient_id>'."""
    return F.concat(F.lit(f"DEL-{stamps.second}-"), recipient_id.cast("string"))


def error_text(message: Column) -> Column:
    """First 500 characters (code points) of an error message."""
    return F.substring(message, 1, 500)


def iso_timestamp(ts: Column) -> Column:
    """ISO-8601 text; '.ffffff' only when the microsecond part is not zero; no zone."""
    frac = F.date_format(ts, "SSSSSS")
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
                    F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
