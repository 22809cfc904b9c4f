"""How well containers are served: overflow periods, emptyings checked against
the sensor, and collections due against collections done.

One faulty sensor can send a large part of all readings, so a container's
readings are ordered within hours. Only a few rows of each hour are then
compared along the container's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binsight.functions.domain import URGENT_ABOVE
from binsight.functions.numeric import exact_pct
from binsight.functions.schedule import WEEKDAYS
from binsight.functions.timeparse import hours_between

LOCAL_OFFSET = "-03:00"


def overflow_episodes(readings: DataFrame, containers: DataFrame) -> DataFrame:
    """Unbroken runs of readings above 90 % per container, with their start,
    length and peak, and the reading that ended them (none while open).

    ``readings`` has one row per message with its ``event_ts``."""
    key = F.struct("event_ts", "received_at", "message_id")
    rows = readings.select("container_id", "fill_level", key.alias("at"), (F.col("fill_level") > URGENT_ABOVE).alias("over"),
                           F.date_trunc("hour", "event_ts").alias("hour"))
    hour = Window.partitionBy("container_id", "hour")
    rows = rows.withColumn("turn", F.coalesce((F.lag("over").over(hour.orderBy("at")) != F.col("over")).cast("int"), F.lit(0)))
    rows = rows.withColumn("run", F.sum("turn").over(hour.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)))
    runs = rows.groupBy("container_id", "hour", "run", "over").agg(
        F.min("at").alias("at"), F.count(F.lit(1)).alias("readings"), F.max("fill_level").alias("peak"))
    runs = runs.withColumn("next", F.lead("at.event_ts").over(hour.orderBy("run")))
    # An hour's first and last run can go on in another hour; those between are whole.
    edge = (F.col("run") == 0) | F.col("next").isNull()
    history = Window.partitionBy("container_id").orderBy("at")
    edges = runs.where(edge).withColumns({
        "next": F.coalesce("next", F.lead("at.event_ts").over(history)),
        "goes_on": F.coalesce(F.lag("over").over(history) & (F.lag("hour").over(history) != F.col("hour")), F.lit(False))})
    edges = edges.withColumn("episode", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(history))
    joined = edges.where("over").groupBy("container_id", "episode").agg(
        F.min("at").alias("at"), F.sum("readings").alias("readings"), F.max("peak").alias("peak"),
        F.max(F.struct("at", "next"))["next"].alias("next")).drop("episode")
    episodes = runs.where(~edge & F.col("over")).select("container_id", "at", "readings", "peak", "next").unionByName(joined)
    return episodes.join(containers.select("container_id", "circuit_id"), "container_id").select(
        "container_id", F.col("at.message_id").alias("first_message_id"), "circuit_id",
        F.col("at.event_ts").alias("started_at"), F.col("next").alias("ended_at"),
        hours_between(F.col("next"), F.col("at.event_ts")).alias("hours"), "readings", F.col("peak").alias("peak_fill"))


def emptying_fill_check(outcomes: DataFrame, readings: DataFrame) -> DataFrame:
    """Fill before and after each applied emptying, by the nearest readings."""
    emptied = outcomes.where(F.col("status") == "applied")
    reading = F.struct("event_ts", "received_at", "message_id", "fill_level")
    events = readings.join(emptied.select("container_id"), "container_id", "left_semi").select(
        "container_id", F.col("event_ts").alias("t"), F.lit(0).alias("kind"), reading.alias("r"),
        F.lit(None).cast("bigint").alias("action_id"), F.lit(None).cast("string").alias("truck_id"))
    events = events.unionByName(emptied.select(
        "container_id", F.col("emptied_at").alias("t"), F.lit(1).alias("kind"), F.lit(None).cast(events.schema["r"].dataType).alias("r"),
        "action_id", "truck_id")).withColumn("hour", F.date_trunc("hour", "t"))
    up = [F.col("t"), F.col("kind"), F.col("r")]
    down = [c.desc() for c in up]

    def latest(value: Column, keys: list[str], order: list[Column], end: int) -> Column:
        return F.last(value, ignorenulls=True).over(Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end))

    hours = events.groupBy("container_id", "hour").agg(F.min("r").alias("first"), F.max("r").alias("last"))
    hours = hours.select("container_id", "hour",
                         latest(F.col("last"), ["container_id"], [F.col("hour")], -1).alias("earlier"),
                         latest(F.col("first"), ["container_id"], [F.col("hour").desc()], -1).alias("later"))
    near = events.withColumns({"before": latest(F.col("r"), ["container_id", "hour"], up, 0),
                               "after": latest(F.col("r"), ["container_id", "hour"], down, 0)}).where("kind = 1")
    near = near.join(hours, ["container_id", "hour"]).withColumns(
        {"before": F.coalesce("before", "earlier"), "after": F.coalesce("after", "later")})
    return near.select(
        "action_id", "container_id", "truck_id", F.col("t").alias("emptied_at"),
        F.col("before.event_ts").alias("before_at"), F.col("before.fill_level").alias("fill_before"),
        F.col("after.event_ts").alias("after_at"), F.col("after.fill_level").alias("fill_after"),
        (F.col("before.fill_level") - F.col("after.fill_level")).alias("fill_drop"))


def schedule_compliance_daily(actions: DataFrame, outcomes: DataFrame, containers: DataFrame) -> DataFrame:
    """Per local day and circuit, containers due by their collection days and
    how many of them were emptied. Days without any emptying are left out."""
    applied = outcomes.where(F.col("status") == "applied").select("action_id", "container_id").join(
        actions.select("action_id", "received_at"), "action_id")
    emptied = applied.select("container_id", F.to_date(F.from_utc_timestamp("received_at", LOCAL_OFFSET)).alias("date")).distinct()
    weekday = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), F.weekday("date") + 1)
    served = containers.where((F.col("status") == "active") & (F.col("circuit_id") != "")).select(
        "container_id", "circuit_id", "collection_days")
    # Due containers are counted per weekday first, so no row per container and day is made.
    due = served.select("circuit_id", F.explode(F.array_distinct("collection_days")).alias("day")).groupBy("circuit_id", "day").agg(
        F.count(F.lit(1)).alias("due"))
    due = emptied.select("date").distinct().withColumn("day", weekday).join(due, "day").drop("day")
    on_day = F.coalesce(F.array_contains("collection_days", weekday), F.lit(False))
    done = emptied.join(served, "container_id").groupBy("date", "circuit_id").agg(
        F.count_if(on_day).alias("emptied_due"), F.count_if(~on_day).alias("emptied_other"))
    n = {c: F.coalesce(c, F.lit(0)) for c in ("due", "emptied_due", "emptied_other")}
    return due.join(done, ["date", "circuit_id"], "full").select(
        "date", "circuit_id", n["due"].alias("due"), n["emptied_due"].alias("emptied_due"),
        (n["due"] - n["emptied_due"]).alias("missed"), n["emptied_other"].alias("emptied_other"),
        F.when(n["due"] > 0, exact_pct(n["emptied_due"], n["due"])).alias("done_pct"))
