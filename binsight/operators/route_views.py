"""Views over the operational route table: labels, comparisons, progress,
legs, map geometry, supersede and plan-rule checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binsight.functions import domain as dm
from binsight.functions.geo import bearing_deg, drive_seconds, haversine_m, road_distance_m
from binsight.functions.numeric import exact_pct, pct_change
from binsight.functions.timeparse import iso_instant
from binsight.operators.common import mode_per_group
from binsight.operators.route_efficiency import run_key

SUPERSEDED_TTL_S = 86400


def _fmt1(x: Column) -> Column:
    return F.format_number(x, 1).cast("string")


def route_display_labels(routes: DataFrame) -> DataFrame:
    m, s = F.col("total_distance_m"), F.col("total_duration_s")
    km = F.round(m.cast("decimal(24,3)") / 1000, 1)
    distance_text = F.when(m.isNull(), F.lit(None)).when(
        m >= 1000, F.concat(km.cast("string"), F.lit(" km"))).otherwise(F.concat(m.cast("string"), F.lit(" m")))
    n = F.round(s.cast("decimal(24,3)") / 60, 0).cast("bigint")
    duration_text = F.when(s.isNull(), F.lit(None)).when(
        n >= 60, F.format_string("%dh %dm", F.floor(n / 60), F.pmod(n, F.lit(60)))
    ).otherwise(F.format_string("%d min", n))
    h = F.floor(s / 3600)
    k = F.floor(F.pmod(s, F.lit(3600)) / 60)
    driver_text = F.when(s.isNull(), F.lit(None)).when(
        h > 0, F.format_string("%dh %dmin", h, k)).otherwise(F.format_string("%dmin", k))
    b = F.col("baseline_distance_m")
    pct = F.when(b > 0, ((b - m) / b * 100.0)).otherwise(F.lit(None).cast("double"))
    return routes.select("route_id", distance_text.alias("distance_text"), duration_text.alias("duration_text"),
                         driver_text.alias("driver_text"), pct.alias("improvement_pct"),
                         dm.improvement_band(pct).alias("improvement_band"))


def active_routes_comparison(routes: DataFrame) -> DataFrame:
    rows = routes.where((F.col("status") == "active") & F.col("baseline_distance_m").isNotNull())
    per = rows.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("total_distance_m").alias("optimized_distance_m"),
        F.max("baseline_distance_m").alias("baseline_distance_m"),
        F.sum("total_duration_s").alias("optimized_duration_s"),
        F.max("baseline_duration_s").alias("baseline_duration_s"),
        F.sum(F.size("stops")).cast("bigint").alias("stops"),
        F.max("baseline_stops").cast("bigint").alias("baseline_stops"),
    ).withColumn("stops_skipped", F.col("baseline_stops") - F.col("stops"))
    total = per.agg(F.lit("__all__").alias("circuit_id"),
                    *[F.sum(c).cast("bigint").alias(c) for c in
                      ("routes", "optimized_distance_m", "baseline_distance_m", "optimized_duration_s",
                       "baseline_duration_s", "stops", "baseline_stops", "stops_skipped")])
    both = per.unionByName(total)
    return both.select(
        "circuit_id", "routes", "optimized_distance_m", "baseline_distance_m", "optimized_duration_s",
        "baseline_duration_s", "stops", "baseline_stops",
        pct_change(F.col("baseline_distance_m"), F.col("optimized_distance_m")).alias("distance_pct"),
        pct_change(F.col("baseline_duration_s"), F.col("optimized_duration_s")).alias("duration_pct"),
        "stops_skipped")


def circuit_route_totals(routes: DataFrame) -> DataFrame:
    rows = routes.where(F.col("status") == "active")
    return rows.groupBy("circuit_id").agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum(F.coalesce(F.size("stops"), F.lit(0))).cast("bigint").alias("stops"),
        F.coalesce(F.sum("total_distance_m"), F.lit(0)).alias("distance_m"),
        F.coalesce(F.sum("total_duration_s"), F.lit(0)).alias("duration_s"),
        F.count_distinct("truck_id").alias("trucks"),
        F.sum("total_demand_kg").alias("demand_kg"),
    )


def routes_live_at(routes: DataFrame, t: Column) -> DataFrame:
    """Routes visible at poll time ``t``: created by then and not yet expired."""
    created = iso_instant(F.col("created_at"))
    alive = (F.col("status") != "superseded") | (F.col("expires_at") > F.unix_seconds(t))
    return routes.where((created <= t) & alive)


def new_routes_since_poll(routes: DataFrame, t1: Column, t2: Column) -> DataFrame:
    later = routes_live_at(routes, t2)
    earlier = routes_live_at(routes, t1).select("route_id")
    return later.join(earlier, "route_id", "left_anti").select(
        "route_id", "circuit_id", "truck_id", iso_instant(F.col("created_at")).alias("created_at"),
        F.size("stops").alias("stops"))


def route_supersede(routes: DataFrame, as_of: Column) -> DataFrame:
    """Newest run per circuit stays active; earlier runs are superseded and
    expire 24 h after the next run of the circuit started."""
    rows = routes.select("route_id", "circuit_id", "status", "created_at",
                         run_key(F.col("created_at")).alias("_run"),
                         iso_instant(F.col("created_at")).alias("_ts"))
    runs = rows.groupBy("circuit_id", "_run").agg(F.min("_ts").alias("_run_start"))
    w = Window.partitionBy("circuit_id").orderBy(F.col("_run").desc())
    # Earliest start among strictly later runs = min over runs ordered after this one.
    later = Window.partitionBy("circuit_id").orderBy("_run").rowsBetween(1, Window.unboundedFollowing)
    runs = (runs.withColumn("_is_last", F.row_number().over(w) == 1)
                .withColumn("_next_start", F.min("_run_start").over(later)))
    out = rows.join(runs, ["circuit_id", "_run"])
    status = F.when(F.col("_is_last"), "active").otherwise("superseded")
    expires = F.when(F.col("_is_last"), F.lit(None).cast("bigint")).otherwise(
        F.unix_seconds("_next_start") + SUPERSEDED_TTL_S)
    out = out.select("route_id", "circuit_id", status.alias("status"), expires.alias("expires_at"),
                     (status != F.col("status")).alias("changed"))
    return out.where(~((F.col("status") == "superseded") & (F.col("expires_at") <= F.unix_seconds(as_of))))


def emptied_events(driver_actions: DataFrame) -> DataFrame:
    return driver_actions.where((F.col("action") == "container_emptied") & F.col("container_id").isNotNull())


def route_stop_progress(routes: DataFrame, driver_actions: DataFrame) -> DataFrame:
    """Per active route: distinct stop containers already reported emptied
    since the route was created. Emptied events are reduced to their latest
    time per container before the join, so a flood of events stays one row."""
    active = routes.where(F.col("status") == "active").select(
        "route_id", "circuit_id", "truck_id", iso_instant(F.col("created_at")).alias("_created"), "stops")
    stops = active.select("route_id", F.explode("stops.container_id").alias("container_id")) \
        .where(F.col("container_id").isNotNull()).distinct()
    last_emptied = emptied_events(driver_actions).groupBy("container_id").agg(F.max("received_at").alias("_last"))
    done = (stops.join(active.select("route_id", "_created"), "route_id")
                 .join(last_emptied, "container_id", "left")
                 .groupBy("route_id").agg(
                     F.count(F.lit(1)).alias("stops"),
                     F.count_if(F.col("_last") >= F.col("_created")).alias("done")))
    out = active.select("route_id", "circuit_id", "truck_id").join(done, "route_id", "left")
    stops_n = F.coalesce("stops", F.lit(0))
    done_n = F.coalesce("done", F.lit(0))
    return out.select("route_id", "circuit_id", "truck_id", stops_n.alias("stops"), done_n.alias("done"),
                      (stops_n - done_n).alias("pending"),
                      F.when(stops_n > 0, exact_pct(done_n, stops_n)).otherwise(0.0).alias("done_pct"))


def route_backfill_records(routes: DataFrame, status: str = "all") -> DataFrame:
    rows = routes if status == "all" else routes.where(F.col("status") == status)
    rows = rows.where(F.col("route_id").isNotNull() & (F.col("route_id") != "")
                      & F.col("circuit_id").isNotNull() & (F.col("circuit_id") != ""))
    created = F.coalesce(F.col("created_at"), F.lit(""))
    base_stops = F.coalesce(F.col("baseline_stops"), F.lit(0))
    opt = F.coalesce(F.size("stops"), F.lit(0))
    return rows.select(
        "route_id", "circuit_id", F.coalesce("truck_id", F.lit("")).alias("truck_id"),
        F.when(created == "", "unknown").otherwise(F.substring(created, 1, 10)).alias("date"),
        created.alias("created_at"),
        F.coalesce("baseline_distance_m", F.lit(0)).cast("bigint").alias("baseline_distance_m"),
        F.coalesce("total_distance_m", F.lit(0)).cast("bigint").alias("total_distance_m"),
        F.coalesce("baseline_duration_s", F.lit(0)).cast("bigint").alias("baseline_duration_s"),
        F.coalesce("total_duration_s", F.lit(0)).cast("bigint").alias("total_duration_s"),
        base_stops.cast("int").alias("baseline_stops"), opt.cast("int").alias("optimized_stops"),
        F.greatest(F.lit(0), base_stops - opt).cast("int").alias("stops_skipped"),
        F.lit(0.0).alias("distance_improvement_pct"), F.lit(0.0).alias("duration_improvement_pct"),
        F.coalesce("solver", F.lit("")).alias("solver"), F.lit("").alias("solver_status"))


def backfill_counts_by_date(records: DataFrame) -> DataFrame:
    return records.groupBy("date").count()


def route_points(routes: DataFrame) -> DataFrame:
    """Ordered points of each route with stops: depot, stops by sequence (ties
    container id), depot. Position 0 is the depot start."""
    rows = routes.where(F.size("stops") > 0).select(
        "route_id", "depot_lat", "depot_lon",
        F.array_sort(F.transform("stops", lambda s: F.struct(
            s["sequence"].alias("sequence"), s["container_id"].alias("container_id"),
            s["latitude"].alias("latitude"), s["longitude"].alias("longitude")))).alias("_stops"))
    depot = F.struct(F.lit(None).cast("int").alias("sequence"), F.lit(None).cast("string").alias("container_id"),
                     F.col("depot_lat").alias("latitude"), F.col("depot_lon").alias("longitude"))
    pts = F.concat(F.array(depot), F.col("_stops"), F.array(depot))
    return rows.select("route_id", F.posexplode(pts).alias("pos", "pt"))


def route_leg_metrics(routes: DataFrame) -> DataFrame:
    pts = route_points(routes)
    w = Window.partitionBy("route_id").orderBy("pos")
    legs = pts.select("route_id", "pos", F.col("pt.container_id").alias("to_container"),
                      F.col("pt.latitude").alias("lat2"), F.col("pt.longitude").alias("lon2"),
                      F.lag("pt.container_id").over(w).alias("from_container"),
                      F.lag("pt.latitude").over(w).alias("lat1"), F.lag("pt.longitude").over(w).alias("lon1"))
    legs = legs.where(F.col("pos") > 0)
    d = road_distance_m(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    legs = legs.select("route_id", F.col("pos").cast("int").alias("leg"), "from_container", "to_container",
                       d.alias("distance_m"), drive_seconds(d).alias("duration_s"),
                       bearing_deg(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("bearing_deg"))
    cum = Window.partitionBy("route_id").orderBy("leg").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return legs.withColumn("cumulative_m", F.sum("distance_m").over(cum))


def route_line(routes: DataFrame) -> Column:
    """[lat, lon] points of a route's drawn line: stored geometry when present,
    else depot, stops by sequence (ties container id), depot."""
    stops = F.array_sort(F.transform("stops", lambda s: F.struct(
        s["sequence"].alias("sequence"), s["container_id"].alias("container_id"),
        F.array(s["latitude"], s["longitude"]).alias("p"))))
    depot = F.array(F.col("depot_lat"), F.col("depot_lon"))
    fallback = F.concat(F.array(depot), F.transform(stops, lambda s: s["p"]), F.array(depot))
    has_geom = F.col("route_geometry").isNotNull() & (F.size("route_geometry") > 0)
    return F.when(has_geom, F.col("route_geometry")).otherwise(fallback)


def route_geometry_export(routes: DataFrame) -> DataFrame:
    rows = routes.where(F.col("status") == "active")
    has_geom = F.col("route_geometry").isNotNull() & (F.size("route_geometry") > 0)
    coords = F.transform(route_line(rows), lambda p: F.array(p[1], p[0]))
    return rows.select("route_id", "circuit_id", "truck_id",
                       F.when(has_geom, "geometry").otherwise("fallback").alias("source"),
                       F.size(coords).alias("points"), coords.alias("coordinates"),
                       F.size("stops").alias("stops"), "total_distance_m")


def geojson_features(export: DataFrame) -> DataFrame:
    """One GeoJSON Feature text per exported route."""
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"), F.col("coordinates").alias("coordinates")).alias("geometry"),
        F.struct("route_id", "circuit_id", "truck_id", "stops", "total_distance_m").alias("properties"))
    return export.select("route_id", F.to_json(feature).alias("feature"))


SHIFT_WINDOWS = (
    # (aliases, start seconds, end seconds from local midnight); night runs to 30 h.
    (("morning", "matutino", "m"), 21600, 50400),
    (("afternoon", "vespertino", "v"), 50400, 79200),
    (("night", "nocturno", "n"), 79200, 108000),
)


def shift_window(shift: Column) -> tuple[Column, Column]:
    key = F.lower(F.trim(shift))
    start = F.lit(None).cast("int")
    end = F.lit(None).cast("int")
    for aliases, lo, hi in reversed(SHIFT_WINDOWS):
        start = F.when(key.isin(*aliases), F.lit(lo)).otherwise(start)
        end = F.when(key.isin(*aliases), F.lit(hi)).otherwise(end)
    return start, end


def route_shift_window_fit(routes: DataFrame, containers: DataFrame) -> DataFrame:
    shifts = mode_per_group(containers.where(F.col("shift").isNotNull()).select("circuit_id", "shift"),
                            ["circuit_id"], "shift", "shift")
    rows = routes.where(F.col("status") == "active").join(shifts, "circuit_id", "left")
    start, end = shift_window(F.col("shift"))
    rows = rows.select("route_id", "circuit_id", "shift", start.alias("window_start"),
                       end.alias("window_end"), "total_duration_s")
    fits = F.when(F.col("window_start").isNull() | F.col("total_duration_s").isNull(), F.lit(None).cast("boolean")) \
        .otherwise(F.col("total_duration_s") <= F.col("window_end") - F.col("window_start"))
    return rows.select("route_id", "circuit_id", "shift", "window_start", "window_end", fits.alias("fits"),
                       F.when(F.col("window_start").isNull(), "unknown_shift").otherwise("ok").alias("status"))


def route_plan_checks(routes: DataFrame, trucks: DataFrame) -> DataFrame:
    cap = trucks.select("truck_id", F.col("capacity_kg").alias("_cap"))
    rows = routes.join(cap, "truck_id", "left")
    load = F.aggregate(F.col("stops"), F.lit(0.0), lambda acc, s: acc + F.coalesce(s["demand_kg"], F.lit(0.0)))
    capacity = F.coalesce(F.col("_cap"), F.lit(dm.DEFAULT_TRUCK_CAPACITY_KG))
    geom = F.col("route_geometry")
    depot = F.array(F.col("depot_lat"), F.col("depot_lon"))
    bad_ends = (geom.isNotNull() & (F.size(geom) > 0)
                & ~((F.element_at(geom, 1) == depot) & (F.element_at(geom, -1) == depot)))
    bad_ends = F.coalesce(bad_ends, F.lit(True)) & geom.isNotNull() & (F.size(geom) > 0)
    checks = F.array_compact(F.array(
        F.when(load > capacity, F.struct(F.lit("over_capacity").alias("check"), load.alias("value"))),
        F.when(bad_ends, F.struct(F.lit("depot_ends").alias("check"), F.lit(None).cast("double").alias("value"))),
        F.when(F.col("total_distance_m").isNull() | (F.col("total_distance_m") <= 0),
               F.struct(F.lit("no_cost").alias("check"), F.lit(None).cast("double").alias("value"))),
    ))
    per_route = rows.select("circuit_id", "route_id", F.explode(checks).alias("c")).select(
        F.col("c.check").alias("check"), "circuit_id", "route_id", F.col("c.value").alias("value"))
    no_active = routes.groupBy("circuit_id").agg(F.count_if(F.col("status") == "active").alias("_a")) \
        .where(F.col("_a") == 0).select(F.lit("no_active_route").alias("check"), "circuit_id",
                                        F.lit(None).cast("string").alias("route_id"),
                                        F.lit(None).cast("double").alias("value"))
    return per_route.unionByName(no_active)


def driver_route_notifications(routes: DataFrame, connections: DataFrame, as_of: Column) -> DataFrame:
    live = connections.where(F.col("circuit_id").isNotNull() & (F.col("ttl") > F.unix_seconds(as_of))) \
        .select("connection_id", "circuit_id")
    active = routes.where(F.col("status") == "active").select(
        "route_id", "circuit_id", "truck_id", F.size("stops").alias("stops"),
        F.round(F.col("total_distance_m").cast("decimal(24,3)") / 1000, 1).cast("double").alias("distance_km"),
        F.round(F.col("total_duration_s").cast("decimal(24,3)") / 60, 1).cast("double").alias("duration_min"))
    out = active.join(live, "circuit_id")
    return out.select("route_id", "connection_id", "circuit_id", "truck_id", "stops", "distance_km", "duration_min")


def notification_messages(notifications: DataFrame) -> DataFrame:
    """Push-sink rows: connection id and the JSON message text."""
    msg = F.to_json(F.struct(F.lit("route_updated").alias("type"), "route_id", "circuit_id", "truck_id",
                             "stops", "distance_km", "duration_min"))
    return notifications.select("connection_id", msg.alias("message"))


MARKER_SPACING_M = 250.0


def line_segments(routes: DataFrame) -> DataFrame:
    """Segments of each route's drawn line with start offset along the line (m)."""
    pts = routes.select("route_id", F.posexplode(route_line(routes)).alias("i", "p"))
    w = Window.partitionBy("route_id").orderBy("i")
    seg = pts.select("route_id", "i", F.col("p")[0].alias("lat1"), F.col("p")[1].alias("lon1"),
                     F.lead(F.col("p")[0]).over(w).alias("lat2"), F.lead(F.col("p")[1]).over(w).alias("lon2"))
    seg = seg.where(F.col("lat2").isNotNull() | F.col("lon2").isNotNull())
    seg = seg.withColumn("len_m", F.coalesce(haversine_m(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")),
                                             F.lit(0.0)))
    run = Window.partitionBy("route_id").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    return seg.withColumn("start_m", F.coalesce(F.sum("len_m").over(run), F.lit(0.0)))


def _interpolate(seg: DataFrame, at: Column) -> list[Column]:
    frac = F.when(F.col("len_m") > 0, (at - F.col("start_m")) / F.col("len_m")).otherwise(F.lit(0.0))
    return [(F.col("lat1") + (F.col("lat2") - F.col("lat1")) * frac).alias("latitude"),
            (F.col("lon1") + (F.col("lon2") - F.col("lon1")) * frac).alias("longitude"),
            bearing_deg(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")).alias("bearing_deg")]


def route_polyline_markers(routes: DataFrame, spacing_m: float = MARKER_SPACING_M) -> DataFrame:
    """Direction markers every ``spacing_m`` metres along each route's line
    (stored geometry, else depot-stops-depot): position and segment bearing."""
    seg = line_segments(routes)
    first = F.floor(F.col("start_m") / spacing_m).cast("int") + 1
    last = F.floor((F.col("start_m") + F.col("len_m")) / spacing_m).cast("int")
    seg = seg.where(last >= first).withColumn("marker_no", F.explode(F.sequence(first, last)))
    at = F.col("marker_no") * F.lit(spacing_m)
    # A marker exactly at a segment end belongs to that segment; skip its duplicate at the next start.
    seg = seg.where(at > F.col("start_m"))
    return seg.select("route_id", "marker_no", at.alias("distance_m"), *_interpolate(seg, at))


def line_point_markers(routes: DataFrame, spacing_m: float = MARKER_SPACING_M) -> DataFrame:
    """Direction markers on points of each route's drawn line, at least
    ``spacing_m`` metres along the line from the marker before."""
    points = F.filter(route_line(routes), lambda p: p[0].isNotNull() & p[1].isNotNull())
    rows = routes.select("route_id", points.alias("p")).where(F.size("p") > 1)

    def segment(i: Column) -> Column:
        a, b = F.get("p", i), F.get("p", i + 1)
        return F.struct(b[0].alias("latitude"), b[1].alias("longitude"), haversine_m(a[0], a[1], b[0], b[1]).alias("length"),
                        bearing_deg(a[0], a[1], b[0], b[1]).alias("bearing_deg"))

    rows = rows.select("route_id", F.transform(F.sequence(F.lit(0), F.size("p") - 2), segment).alias("segments"))
    marker = "struct<latitude:double,longitude:double,bearing_deg:double,distance_m:double>"
    start = F.struct(F.lit(0.0).alias("line"), F.lit(0.0).alias("since"), F.array().cast(f"array<{marker}>").alias("markers"))

    def along(done: Column, s: Column) -> Column:
        since, line = done["since"] + s["length"], done["line"] + s["length"]
        here = F.struct(s["latitude"], s["longitude"], s["bearing_deg"], line).cast(marker)
        due = since >= spacing_m
        return F.struct(line.alias("line"), F.when(due, 0.0).otherwise(since).alias("since"),
                        F.when(due, F.concat(done["markers"], F.array(here))).otherwise(done["markers"]).alias("markers"))

    found = rows.select("route_id", F.posexplode(F.aggregate("segments", start, along, lambda done: done["markers"])).alias("n", "m"))
    return found.select("route_id", (F.col("n") + 1).alias("marker"), "m.*")


def circuit_operations(containers: DataFrame, trucks: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per circuit with its containers, trucks and active routes, newest route first."""
    def members(df: DataFrame, name: str, *columns: str | Column) -> DataFrame:
        return df.where("circuit_id <> ''").groupBy("circuit_id").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(name))

    def newest_first(a: Column, b: Column) -> Column:
        made_a, made_b = (F.coalesce(r["created_at"], F.lit("")) for r in (a, b))
        return F.when(made_a > made_b, -1).when(made_a < made_b, 1).when(a["route_id"] < b["route_id"], -1).when(
            a["route_id"] > b["route_id"], 1).otherwise(0)

    parts = [
        members(containers, "containers", "container_id", F.col("fill_level").cast("double").alias("fill_level"), "needs_collection"),
        members(trucks, "trucks", "truck_id", "status"),
        members(routes.where(F.col("status") == "active"), "routes", "route_id", "truck_id", "created_at",
                F.coalesce(F.size("stops"), F.lit(0)).alias("stops")).withColumn("routes", F.array_sort("routes", newest_first)),
    ]
    out = parts[0].join(parts[1], "circuit_id", "full").join(parts[2], "circuit_id", "full")
    return out.select("circuit_id", *[F.coalesce(c, F.array().cast(out.schema[c].dataType)).alias(c)
                                      for c in ("containers", "trucks", "routes")])
