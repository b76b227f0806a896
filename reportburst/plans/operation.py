"""A day's work on a stored recipient table and delivery log, each step reading what earlier ones wrote."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reportburst.operators import burst, recipients
from reportburst.plans import distribution
from reportburst.session import fresh_dir
from reportburst.sources import tables as tbl
from reportburst.sources.store import Store

RUN_TS = "2027-01-04 07:00:00"


def merge_requests(store: Store) -> None:
    """Apply the change requests to the stored recipient table."""
    store.replace_recipients(lambda config: recipients.apply_requests(config, store.given.recipient_requests).table)


def distribute(store: Store, cfg: distribution.RunConfig, resume: bool = False) -> None:
    """Run a distribution for all active recipients, or for those that the stored log doesn't show as done."""
    who = burst.active(store.recipient_config())
    if resume:
        who = distribution.pending_recipients(store.recipient_config(), store.delivery_audit_log(), cfg)
    work = fresh_dir(store.spark, "distribution")
    store.append_log(lambda path: distribution.run_distribution(store.spark, store.given, cfg, work, path, recipients=who))


def daily_operation(spark: SparkSession, namespace: str, run_ts: str = RUN_TS) -> DataFrame:
    """Merge the change requests, run a dry distribution and resume it; returns the log rows that were added.

    The resumed run repeats failed recipients only, unless another row with the same id was delivered.
    """
    store = Store(spark, fresh_dir(spark, "store"), tbl.Tables(spark, namespace))
    cfg = distribution.RunConfig(datetime.fromisoformat(run_ts))
    merge_requests(store)
    distribute(store, cfg)
    distribute(store, cfg, resume=True)
    return store.added_log()
