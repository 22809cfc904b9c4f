"""Driver app actions: outcome of each 'container emptied' action and the
container state it leaves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def emptied_outcomes(actions: DataFrame, connections: DataFrame, containers: DataFrame) -> DataFrame:
    """One row per action: applied, rejected_action, missing_container or
    unknown_container, with the truck of the driver's session."""
    known = containers.select(F.col("container_id").alias("_k")).distinct()
    trucks = connections.select("connection_id", F.col("truck_id").alias("_truck"))
    rows = actions.join(trucks, "connection_id", "left").join(known, F.col("container_id") == F.col("_k"), "left")
    status = (F.when(F.coalesce(F.col("action"), F.lit("")) != "container_emptied", "rejected_action")
              .when(F.col("container_id").isNull() | (F.col("container_id") == ""), "missing_container")
              .when(F.col("_k").isNull(), "unknown_container").otherwise("applied"))
    return rows.select("action_id", "container_id", F.coalesce("_truck", F.lit("unknown")).alias("truck_id"),
                       F.when(status == "applied", F.col("received_at")).alias("emptied_at"),
                       status.alias("status"))


def apply_emptied(containers: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Container state after the latest applied emptying of each container."""
    last = outcomes.where(F.col("status") == "applied").groupBy("container_id").agg(
        F.max(F.struct("emptied_at", "action_id", "truck_id")).alias("e"))
    out = containers.join(last, "container_id", "left")
    hit = F.col("e").isNotNull()
    return out.select(
        "container_id", "circuit_id",
        F.when(hit, F.lit(0).cast("decimal(5,1)")).otherwise(F.col("fill_level")).alias("fill_level"),
        F.when(hit, F.lit(False)).otherwise(F.col("needs_collection")).alias("needs_collection"),
        F.when(hit, F.lit("LOW")).otherwise(F.col("priority")).alias("priority"),
        F.when(hit, F.date_format("e.emptied_at", "yyyy-MM-dd'T'HH:mm:ss'+00:00'")).otherwise(
            F.col("last_emptied_at")).alias("last_emptied_at"),
        F.when(hit, F.col("e.truck_id")).otherwise(F.col("last_emptied_by")).alias("last_emptied_by"))
