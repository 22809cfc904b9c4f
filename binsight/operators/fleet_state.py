"""Views over the operational state tables (containers, trucks): circuit
lists, fleet indicators, map filters and sampling for planning trials."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binsight.functions import domain as dm
from binsight.functions.numeric import exact_pct, rounded_avg
from binsight.operators.common import top_k_per_group

FILL_BANDS = (("low", 0.0, 30.0), ("medium", 30.0, 60.0), ("high", 60.0, 80.0), ("full", 80.0, 101.0))


def _fill(containers: DataFrame) -> Column:
    return F.col("fill_level").cast("double")


def circuit_list_stats(containers: DataFrame) -> DataFrame:
    """Per circuit: containers, needing collection, mean fill and four fill bands."""
    f = _fill(containers)
    rows = containers.where(F.col("circuit_id").isNotNull() & (F.col("circuit_id") != ""))
    return rows.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("total_containers"),
        F.count_if(F.col("needs_collection")).alias("needs_collection"),
        rounded_avg(F.col("fill_level")).alias("avg_fill_level"),
        F.count_if(f < 30).alias("fill_below_30"),
        F.count_if((f >= 30) & (f < 60)).alias("fill_30_60"),
        F.count_if((f >= 60) & (f < 80)).alias("fill_60_80"),
        F.count_if(f >= 80).alias("fill_above_80"),
    )


def fleet_kpis(circuit_stats: DataFrame, trucks: DataFrame) -> DataFrame:
    """One row of fleet indicators (container-weighted mean fill)."""
    c = circuit_stats.agg(
        F.count(F.lit(1)).alias("circuits"),
        F.coalesce(F.sum("total_containers"), F.lit(0)).alias("containers"),
        F.coalesce(F.sum("needs_collection"), F.lit(0)).alias("needs_collection"),
        F.sum(F.col("avg_fill_level").cast("decimal(20,1)") * F.col("total_containers")).alias("_wsum"),
    )
    # Truck counts enter as scalar subqueries of the single-row truck aggregate.
    trucks_n = trucks.select(F.count(F.lit(1))).scalar()
    working = trucks.select(F.count_if(F.col("status").isin("active", "en_route"))).scalar()
    idle = trucks.select(F.count_if(F.col("status") == "idle")).scalar()
    has = F.col("containers") > 0
    return c.select(
        "circuits", "containers", "needs_collection",
        F.when(has, F.round(F.col("_wsum") / F.col("containers"), 1).cast("double")).otherwise(0.0).alias("avg_fill"),
        F.when(has, exact_pct(F.col("needs_collection"), F.col("containers"))).otherwise(0.0).alias("needs_share_pct"),
        trucks_n.alias("trucks"), working.alias("working_trucks"), idle.alias("idle_trucks"))


def fill_distribution(circuit_stats: DataFrame) -> DataFrame:
    """Fleet-wide containers and share per fill band (exactly four rows)."""
    sums = circuit_stats.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in
                               ("fill_below_30", "fill_30_60", "fill_60_80", "fill_above_80")])
    long = sums.select(F.expr(
        "stack(4, 'below_30', fill_below_30, '30_60', fill_30_60, '60_80', fill_60_80, "
        "'above_80', fill_above_80) as (band, containers)"),
        (F.col("fill_below_30") + F.col("fill_30_60") + F.col("fill_60_80") + F.col("fill_above_80")).alias("_tot"))
    return long.select("band", F.col("containers").cast("bigint"),
                       F.when(F.col("_tot") > 0, exact_pct(F.col("containers"), F.col("_tot"))).otherwise(0.0).alias("share_pct"))


def kpis_by_shift(containers: DataFrame) -> DataFrame:
    rows = containers.where(F.col("circuit_id").isNotNull() & (F.col("circuit_id") != ""))
    shift = F.when(F.col("shift").isNull() | (F.col("shift") == ""), "sin_turno").otherwise(F.col("shift"))
    return rows.withColumn("shift", shift).groupBy("shift").agg(
        F.count_distinct("circuit_id").alias("circuits"),
        F.count(F.lit(1)).alias("containers"),
        F.count_if(F.col("needs_collection")).alias("needs_collection"),
        rounded_avg(F.col("fill_level")).alias("avg_fill"),
    )


def top_circuits_by_need(circuit_stats: DataFrame, comparison: DataFrame, k: int = 10) -> DataFrame:
    need = top_k_per_group(
        circuit_stats.select("circuit_id", F.col("needs_collection").cast("double").alias("value"),
                             F.lit("need").alias("list")),
        ["list"], [F.col("value").desc(), F.col("circuit_id").asc()], k)
    saved = (F.col("baseline_distance_m") - F.col("optimized_distance_m")).cast("decimal(24,3)") / 1000
    saving = top_k_per_group(
        comparison.where(F.col("circuit_id") != "__all__").select(
            "circuit_id", saved.alias("_saved"), F.lit("saving").alias("list")),
        ["list"], [F.col("_saved").desc(), F.col("circuit_id").asc()], k)
    saving = saving.select("circuit_id", F.round("_saved", 1).cast("double").alias("value"), "list", "rank")
    return need.unionByName(saving).select("list", F.col("rank").cast("int"), "circuit_id", "value")


def containers_in_fill_band(containers: DataFrame, circuits: list[str] | None, shift: str | None,
                            band: str) -> DataFrame:
    """Map filter over circuits (empty = all), shift (None = all) and a fill band."""
    bounds = {name: (lo, hi) for name, lo, hi in FILL_BANDS}
    if band not in bounds:
        raise ValueError(f"unknown fill band {band!r}; expected one of {sorted(bounds)}")
    lo, hi = bounds[band]
    f = F.coalesce(_fill(containers), F.lit(0.0))
    rows = containers.where((f >= lo) & (f < hi))
    if circuits:
        rows = rows.where(F.col("circuit_id").isin(list(circuits)))
    if shift is not None:
        rows = rows.where(F.col("shift") == shift)
    return rows.select("container_id", "circuit_id", "shift",
                       F.col("latitude").cast("double").alias("latitude"),
                       F.col("longitude").cast("double").alias("longitude"),
                       f.alias("fill"), "status")


def trucks_by_circuit(trucks: DataFrame) -> DataFrame:
    s = F.col("status")
    return trucks.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("trucks"),
        F.count_if(s == "idle").alias("idle"),
        F.count_if(s.isin("active", "en_route")).alias("working"),
        F.count_if(s == "maintenance").alias("maintenance"),
        F.sum(F.coalesce(F.col("capacity_kg"), F.lit(dm.DEFAULT_TRUCK_CAPACITY_KG))).alias("capacity_kg"),
        F.array_sort(F.collect_list(F.when(s == "idle", F.col("truck_id")))).alias("idle_ids"),
    )


def fill_class_labels(containers: DataFrame) -> DataFrame:
    f = F.coalesce(_fill(containers), F.lit(0.0))
    return containers.select("container_id", f.alias("fill"), dm.fill_class(f).alias("fill_class"),
                             dm.driver_badge(f).alias("driver_badge"), dm.bar_band(f).alias("bar_band"))


def shift_circuits(containers: DataFrame, as_of: Column) -> DataFrame:
    """Circuits to plan now: current local shift (UTC-3), active containers needing collection."""
    shift = dm.shift_from_local_hour(dm.local_hour(as_of))
    rows = containers.where(F.col("needs_collection") & (F.col("status") == "active")
                            & (F.col("shift") == shift)
                            & F.col("circuit_id").isNotNull() & (F.col("circuit_id") != ""))
    return rows.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("containers_needing")).select(
        shift.alias("shift"), "circuit_id", "containers_needing")


def qualification_report(containers: DataFrame, min_mandatory: int = 5) -> DataFrame:
    f = F.coalesce(_fill(containers), F.lit(0.0))
    rows = containers.where(F.col("circuit_id").isNotNull() & (F.col("circuit_id") != ""))
    per = rows.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("total"),
                                         F.count_if(f > 60).alias("mandatory"))
    per = per.select("circuit_id", "total", "mandatory",
                     (F.col("mandatory") >= min_mandatory).alias("qualifies"),
                     F.lit(None).cast("bigint").alias("qualifying"))
    total = per.agg(F.lit("__all__").alias("circuit_id"),
                    F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
                    F.coalesce(F.sum("mandatory"), F.lit(0)).alias("mandatory"),
                    (F.count_if("qualifies") > 0).alias("qualifies"),
                    F.count_if("qualifies").alias("qualifying"))
    return per.unionByName(total)


def stratified_fill_sample(containers: DataFrame, fraction: float = 0.6, min_mandatory: int = 5,
                           fill_pct: float = 75.0, salt: str = "42") -> DataFrame:
    """Repeatable per-circuit top-up sample of low-fill containers, chosen by a
    stable md5 hash fraction of (container_id, salt)."""
    from pyspark.sql import Window
    f = F.coalesce(_fill(containers), F.lit(0.0))
    rows = containers.where(F.col("circuit_id").isNotNull() & (F.col("circuit_id") != "")) \
        .select("circuit_id", "container_id", f.alias("fill"))
    per = rows.groupBy("circuit_id").agg(F.count(F.lit(1)).alias("n"),
                                         F.count_if(F.col("fill") > 60).alias("urgent"),
                                         F.count_if(F.col("fill") <= 60).alias("cand"))
    per = per.where(F.col("urgent") < min_mandatory).select(
        "circuit_id", F.least(F.greatest(F.lit(5), F.floor(F.col("n") * F.lit(fraction))), F.col("cand")).alias("take"))
    h = F.conv(F.substring(F.md5(F.concat(F.col("container_id"), F.lit(":" + salt))), 1, 8), 16, 10) \
        .cast("double") / F.lit(4294967295.0)
    cand = rows.where(F.col("fill") <= 60).withColumn("hash_frac", h).join(per, "circuit_id")
    w = Window.partitionBy("circuit_id").orderBy("hash_frac", "container_id")
    chosen = cand.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("take"))
    return chosen.select("circuit_id", "container_id", "hash_frac", F.lit(float(fill_pct)).alias("new_fill"),
                         F.lit(True).alias("needs_collection"))
