"""Jobs on a stored recipient table and log that read what earlier ones wrote."""

from __future__ import annotations

from datetime import datetime

import pytest
from reportburst.plans import distribution, jobs
from reportburst.sources.tables import Tables
from tests.conftest import data_dir

CFG = distribution.RunConfig(datetime(2027, 1, 4, 7))


def test_slice_shares_add_up(spark):
    rows = jobs.recipient_slice_skew(spark, data_dir("odd")).collect()
    assert abs(sum(r.bytes_share for r in rows) - 1) < 1e-9 and min(r.rendered_bytes for r in rows) > 0
    active = Tables(spark, data_dir("odd")).recipient_config.where(
        "is_active and report_type in ('portfolio_summary', 'collection_report')").count()
    assert sum(r.recipients for r in rows) == active
