"""Deliveries judged by the settings that recipients had when they were sent.

Each stretch of a recipient row between changes of its own counts 1 from the time it came into force and -1 from the time
it ended. So the number of rows that cover a delivery is a running sum over changes and deliveries in the order of time,
and no delivery is paired with the versions of its recipient, however many there are.

Bulk changes aren't paired with rows either. After one, all rows that are older have its value. Only rows changed since
count by their own, which is a running sum that starts anew with each bulk change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportburst.operators.history import bulk_changes, stretches
from reportburst.operators.ranking import running

REPORT = ["recipient_id", "email", "report_type", "filter_value"]
COUNTS = ["rows", "new", "new_active"]


def times_in_force(requests: DataFrame) -> DataFrame:
    """``(request_seq, at)``: a request holds once it and all before it were made, so late ones keep their place."""
    return running(requests.select("request_seq", "requested_at"), {"at": "requested_at"}, [F.col("request_seq").asc()],
                   how="max").select("request_seq", "at")


def _changes(rows: DataFrame, times: DataFrame) -> DataFrame:
    """Changes of the number of rows per report and time; ``at`` is NULL for the start.

    ``new`` and ``new_active`` count only rows and active rows that began after the same number of ``bulks``.
    """
    flag, same = F.col("is_active").cast("int"), (F.col("from_bulks") == F.col("to_bulks")).cast("int")
    flag = F.coalesce(flag, F.lit(0))
    ends = F.array(
        F.struct(F.col("from_seq").alias("request_seq"), F.col("from_bulks").alias("bulks"), F.lit(1).alias("rows"),
                 F.lit(1).alias("new"), flag.alias("new_active")),
        F.struct(F.col("to_seq").alias("request_seq"), F.col("to_bulks").alias("bulks"), F.lit(-1).alias("rows"),
                 (-same).alias("new"), (-same * flag).alias("new_active")))
    steps = rows.select(*REPORT, F.explode(ends).alias("_s")).select(*REPORT, "_s.*").where("request_seq is not null")
    return steps.join(times, "request_seq", "left").groupBy(*REPORT, "bulks", "at").agg(
        *[F.sum(c).alias(c) for c in COUNTS])


def _hour(at: Column) -> Column:
    return F.datediff(at, F.lit("1970-01-01").cast("date")) * 24 + F.hour(at)


def _bulks_by_hour(bulks: DataFrame, times: DataFrame) -> DataFrame:
    """For each hour up to the one after the last bulk change: the last one before it, and those in it, in order."""
    per_hour = bulks.select("b", "request_seq", "is_active").join(times, "request_seq").groupBy(_hour(F.col("at")).alias("_from")) \
        .agg(F.sort_array(F.collect_list(F.struct("b", "at", "is_active"))).alias("_in"))
    by_time = Window.orderBy("_from")  # one row per hour
    last = F.slice("_in", -1, 1)
    filled = per_hour.select("_from", "_in", last.alias("_end"), F.lag(last).over(by_time).alias("_before"),
                             F.coalesce(F.lead("_from").over(by_time) - 1, F.col("_from") + 1).alias("_to")) \
        .withColumn("_hour", F.explode(F.sequence("_from", "_to")))
    within = F.when(F.col("_before").isNull(), F.col("_in")).otherwise(F.concat("_before", "_in"))
    return filled.select("_hour", F.when(F.col("_hour") == F.col("_from"), within).otherwise(F.col("_end")).alias("_set"))


def _counted(deliveries: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``deliveries`` with the numbers of rows and active rows that share their ``keys`` at their time ``at``."""
    steps = changes.groupBy(*keys, "bulks", "at").agg(*[F.sum(c).alias(f"_{c}") for c in COUNTS]) \
        .where("_rows <> 0 or _new <> 0 or _new_active <> 0")
    both = deliveries.withColumn("_sent", F.lit(True)).unionByName(steps, allowMissingColumns=True)
    sums = running(both, {"rows": "_rows"}, [F.col("at").asc_nulls_first()], keys, within=["bulks"],
                   values_within={"new": "_new", "new_active": "_new_active"})
    older = F.when(F.col("bulk_value"), F.col("rows") - F.col("new")).otherwise(0)
    return sums.where("_sent").select(*deliveries.columns, "rows", (F.col("new_active") + older).alias("active"))


def wrongful_deliveries(log: DataFrame, config: DataFrame, requests: DataFrame) -> DataFrame:
    """Sent reports for which no active row had the same recipient, address, report type and filter at that moment.

    ``reason`` is 'absent' if no row had the recipient's id, 'inactive' if none of those was active, else 'settings'.
    Deliveries from before the first request are left out, since the settings of that time are unknown. NULL equals NULL.
    Repeated log rows are judged each.
    """
    times = times_in_force(requests).checkpoint()
    bulks = bulk_changes(requests)
    changes = _changes(stretches(config, requests, bulks), times).checkpoint()
    hours = _bulks_by_hour(bulks, times).checkpoint()
    known = times.agg(F.min("at").alias("_known")).crossJoin(hours.agg(F.max("_hour").alias("_end")))  # one row
    latest = F.try_element_at(F.filter("_set", lambda b: b["at"] <= F.col("delivered_at")), F.lit(-1))
    sent = log.where("status = 'SUCCESS'").crossJoin(F.broadcast(known)).where("delivered_at >= _known") \
        .withColumn("_hour", F.least(_hour(F.col("delivered_at")), "_end")).join(F.broadcast(hours), "_hour", "left") \
        .withColumn("_bulk", latest).select(
            "delivery_id", "recipient_id", "email", "report_type", F.col("region_filter").alias("filter_value"),
            F.col("delivered_at").alias("at"), F.coalesce("_bulk.b", F.lit(0)).cast("bigint").alias("bulks"),
            F.col("_bulk.is_active").alias("bulk_value"))
    uncovered = _counted(sent, changes, REPORT).where("active = 0").drop("rows", "active")
    reason = F.when(F.col("rows") == 0, "absent").when(F.col("active") == 0, "inactive").otherwise("settings")
    return _counted(uncovered, changes, ["recipient_id"]).select(
        "delivery_id", "recipient_id", "email", "report_type", F.col("filter_value").alias("region_filter"),
        F.col("at").alias("delivered_at"), reason.alias("reason"))
