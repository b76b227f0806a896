"""Every version of every recipient row over a feed of change requests.

A row lives from its creation (or the start) to the next delete of its id. Updates and toggles reach only the life they
fall in. Bulk changes reach all rows, so pairing them with rows grows with the product of both. Rows are therefore
followed from one change of their own to the next. In such a stretch only bulk changes touch a row, and only those that
bring another value than the one before matter. They are added last, where the versions are returned, and aren't shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportburst.operators.joins import MAX_BROADCAST_ROWS
from reportburst.operators.ranking import positions, running
from reportburst.operators.recipient_ids import with_count_before
from reportburst.operators.recipients import CONFIG_COLUMNS, PATCH_FIELDS, created_rows

START = -1  # stands for the request_seq of rows that the table holds from the start
TEXT_FIELDS = [c for c in PATCH_FIELDS if c != "is_active"]
LIFE = ["recipient_id", "_birth"]


def bulk_changes(requests: DataFrame) -> DataFrame:
    """The bulk changes, numbered by ``b`` from 1, with the number ``t`` of turns up to each and the next turn's ``turn_after``.

    A turn is a bulk change that brings another value than the one before.
    """
    order = [F.col("request_seq").asc()]
    bulks = positions(requests.where(_is_bulk()).select("request_seq", "is_active"), order, name="b")
    before = bulks.select((F.col("b") + 1).alias("b"), F.col("is_active").alias("_was"))
    turn = (~F.col("is_active").eqNullSafe(F.col("_was"))).cast("bigint")
    bulks = running(bulks.join(before, "b", "left").withColumn("turn", turn).drop("_was"), {"t": "turn"}, order)
    after = bulks.where("turn = 1").select((F.col("t") - 1).alias("t"), F.col("request_seq").alias("turn_after"))
    return bulks.join(after, "t", "left").select("b", "t", "request_seq", "is_active", "turn", "turn_after").checkpoint()


def _is_bulk() -> Column:
    return F.coalesce((F.col("action") == "bulk_toggle") & F.col("is_active").isNotNull(), F.lit(False))


def _lives(rows: DataFrame, requests: DataFrame, bulks: DataFrame) -> DataFrame:
    """Births, and the updates, toggles and first delete that reach them: one event per life and request.

    ``_last`` and ``_next`` are the bulk changes before and after each. The last one is an event too if it falls in the life
    and no other event came since.
    """
    bulk = F.struct("b", "t", "request_seq", "is_active", "turn_after")
    last, following = bulks.select("b", bulk.alias("_last")), bulks.select((F.col("b") - 1).alias("b"), bulk.alias("_next"))
    around = with_count_before(requests.where(~_is_bulk()).select("request_seq"), bulks, "b") \
        .join(last, "b", "left").join(following, "b", "left").drop("b")
    update = F.col("action") == "update"
    own = requests.where(F.col("action").isin("update", "toggle", "delete")).select(
        "recipient_id", "request_seq", "action", *[F.when(update, F.col(c)).alias(c) for c in PATCH_FIELDS])
    births = rows.select("recipient_id", F.col("_birth").alias("request_seq"), F.lit("birth").alias("action")).distinct()
    given, created = births.where(F.col("request_seq") == START), births.where(F.col("request_seq") != START)
    first = following.where("b = 0").agg(F.first("_next").alias("_next"))  # one row
    by_id = Window.partitionBy("recipient_id").orderBy("request_seq")
    life = Window.partitionBy(*LIFE).orderBy("request_seq")
    earlier = life.rowsBetween(Window.unboundedPreceding, -1)
    birth = F.when(F.col("action") == "birth", F.col("request_seq"))
    lives = created.unionByName(own, allowMissingColumns=True).join(around, "request_seq") \
        .unionByName(given.crossJoin(F.broadcast(first)), allowMissingColumns=True) \
        .withColumn("_birth", F.last(birth, ignorenulls=True).over(by_id)).where(F.col("_birth").isNotNull()) \
        .withColumn("_over", F.count(F.when(F.col("action") == "delete", 1)).over(earlier)) \
        .withColumn("_since", F.lag("request_seq").over(life)).where(F.col("_over") == 0)
    with_bulk = F.when(F.col("_last.request_seq") > F.col("_since"), F.array(F.lit(True), F.lit(False))) \
        .otherwise(F.array(F.lit(False)))
    is_bulk = F.col("_bulk")
    return lives.withColumn("_bulk", F.explode(with_bulk)).select(
        *LIFE, F.when(is_bulk, F.col("_last.request_seq")).otherwise(F.col("request_seq")).alias("request_seq"),
        F.when(is_bulk, "bulk_toggle").otherwise(F.col("action")).alias("action"),
        F.when(is_bulk, F.col("_last.is_active")).otherwise(F.col("is_active")).alias("is_active"),
        *[F.when(~is_bulk, F.col(c)).alias(c) for c in TEXT_FIELDS], "_last", "_next")


def _value(state: str, column: str) -> Column:
    """A row's value of ``column`` once the changes in ``state`` are made."""
    if column == "is_active":
        since = F.col(f"{state}.toggles") - F.coalesce(F.col(f"{state}.set.toggles"), F.lit(0))
        flag = F.coalesce(F.col(f"{state}.set.is_active"), F.col(column))
        return F.when(since % 2 == 1, ~flag).otherwise(flag)
    return F.coalesce(F.col(f"{state}.{column}"), F.col(column)) if column in TEXT_FIELDS else F.col(column)


def stretches(config: DataFrame, requests: DataFrame, bulks: DataFrame) -> DataFrame:
    """Each row's values after every change of its own, with the requests of that change and the next (``from_seq``, ``to_seq``).

    Until the next one, only bulk changes touch the row: ``_next`` is the first that comes. ``from_bulks`` and ``to_bulks``
    count the bulk changes before either request, ``to_turns`` the turns before the latter.
    """
    given = config.select(*CONFIG_COLUMNS, F.lit(START).cast("bigint").alias("_birth"))
    created = created_rows(config, requests).withColumnRenamed("request_seq", "_birth")
    # stored, so that row numbers stay the same when a lost task is run again
    rows = given.unionByName(created).withColumn("_row", F.monotonically_increasing_id()).checkpoint()

    life = Window.partitionBy(*LIFE).orderBy("request_seq")
    events = _lives(rows, requests, bulks).withColumn("toggles", F.count(F.when(F.col("action") == "toggle", 1)).over(life))
    flag = F.when(F.col("is_active").isNotNull(), F.struct("is_active", "toggles"))
    state = F.struct(F.col("toggles"), F.last(flag, ignorenulls=True).over(life).alias("set"),
                     *[F.last(c, ignorenulls=True).over(life).alias(c) for c in TEXT_FIELDS])
    states = events.select(*LIFE, "request_seq", "action", "_last", "_next", state.alias("_now")) \
        .withColumn("_before", F.lag("_now").over(life)).where(F.col("action") != "bulk_toggle")

    changed = F.col("action").isin("birth", "delete")
    for c in PATCH_FIELDS:
        changed = changed | ~_value("_now", c).eqNullSafe(_value("_before", c))
    number, turns = F.coalesce("_last.b", F.lit(0)), F.coalesce("_last.t", F.lit(0))
    following = F.lead(F.struct("request_seq", number.alias("b"), turns.alias("t"))).over(
        Window.partitionBy("_row").orderBy("request_seq"))
    return rows.join(states, LIFE).where(changed) \
        .select("action", *[_value("_now", c).alias(c) for c in CONFIG_COLUMNS], F.col("request_seq").alias("from_seq"),
                number.alias("from_bulks"), "_next", following.alias("_to")) \
        .where(F.col("action") != "delete") \
        .select(*CONFIG_COLUMNS, "from_seq", F.col("_to.request_seq").alias("to_seq"), "from_bulks",
                F.col("_to.b").alias("to_bulks"), F.col("_to.t").alias("to_turns"), "_next")


def recipient_history(config: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per version: its values, and the requests that brought (``from_seq``) and ended it (``to_seq``).

    ``from_seq`` is NULL for values given at the start, ``to_seq`` while a version holds. Equal rows and rows that share
    an id are followed separately. Requests that change no value start no version.
    """
    bulks = bulk_changes(requests)
    turns = bulks.where("turn = 1").select(F.col("t").alias("_t"), F.struct("request_seq", "is_active", "turn_after").alias("_turn"))
    total = turns.count()
    # A stretch gives its first version (0), one by the first bulk change if that brings another value (1), and one by each later turn.
    reached = F.col("_next").isNotNull() & (F.col("to_seq").isNull() | (F.col("_next.request_seq") < F.col("to_seq")))
    differs = ~F.col("_next.is_active").eqNullSafe(F.col("is_active"))
    later = F.coalesce("to_turns", F.lit(total)) - F.col("_next.t")
    none = F.array().cast("array<bigint>")
    parts = F.concat(F.array(F.lit(0).cast("bigint")), F.when(reached & differs, F.array(F.lit(1).cast("bigint"))).otherwise(none),
                     F.when(reached & (later > 0), F.sequence(F.lit(2).cast("bigint"), later + 1)).otherwise(none))
    versions = stretches(config, requests, bulks).withColumn("_part", F.explode(parts)) \
        .withColumn("_t", F.when(F.col("_part") > 1, F.col("_next.t") + F.col("_part") - 1)) \
        .join(F.broadcast(turns) if total <= MAX_BROADCAST_ROWS else turns, "_t", "left")

    def by_part(first: Column, second: Column, others: str) -> Column:
        return F.when(F.col("_part") == 0, first).when(F.col("_part") == 1, second).otherwise(F.col(f"_turn.{others}"))

    flag = by_part(F.col("is_active"), F.col("_next.is_active"), "is_active")
    since = by_part(F.when(F.col("from_seq") != START, F.col("from_seq")), F.col("_next.request_seq"), "request_seq")
    until = by_part(F.when(differs, F.col("_next.request_seq")).otherwise(F.col("_next.turn_after")),
                    F.col("_next.turn_after"), "turn_after")
    return versions.select(*[flag.alias(c) if c == "is_active" else F.col(c) for c in CONFIG_COLUMNS],
                           since.alias("from_seq"), F.least("to_seq", until).alias("to_seq"))
