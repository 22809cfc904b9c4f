"""Lake jobs: Bronze -> Silver loads, the nightly refresh, catch-up of missed
dates, the rolling trend table and retention.

Outputs go below a caller-given folder; the registered entry points use a new
folder under ``spark.checkpoint.dir`` for each run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binsight.operators import fill_reports as fr
from binsight.operators import prediction as pr
from binsight.operators import route_efficiency as re_
from binsight.operators.readings import container_day_stats
from binsight.functions.timeparse import event_time
from binsight.session import job_folder, path_exists
from binsight.sources.bronze import FIELDS, file_outcomes, landed_objects, one_per_line, parse_sensor_files, typed_readings
from binsight.sources.sinks import read_partitioned, write_partitioned
from binsight.sources.tables import read_table

SILVER_READINGS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("container_id", T.StringType()), T.StructField("timestamp", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in ("fill_level", "battery", "temperature", "latitude", "longitude")],
    T.StructField("date", T.StringType()),
])

SILVER_ROUTES_SCHEMA = T.StructType([
    T.StructField("route_id", T.StringType()), T.StructField("circuit_id", T.StringType()),
    T.StructField("truck_id", T.StringType()), T.StructField("created_at", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ("baseline_distance_m", "total_distance_m",
                                               "baseline_duration_s", "total_duration_s")],
    *[T.StructField(c, T.IntegerType()) for c in ("baseline_stops", "optimized_stops", "stops_skipped")],
    T.StructField("distance_improvement_pct", T.DoubleType()), T.StructField("duration_improvement_pct", T.DoubleType()),
    T.StructField("solver", T.StringType()), T.StructField("solver_status", T.StringType()),
    T.StructField("date", T.StringType()),
])

TREND_SCHEMA = T.StructType([
    T.StructField("circuit_id", T.StringType()), T.StructField("avg_distance_pct", T.DoubleType()),
    T.StructField("avg_duration_pct", T.DoubleType()), T.StructField("baseline_km", T.DoubleType()),
    T.StructField("optimized_km", T.DoubleType()), T.StructField("saved_km", T.DoubleType()),
    T.StructField("stops_skipped", T.LongType()), T.StructField("routes", T.LongType()),
    T.StructField("date", T.StringType()),
])

ROUTE_COLUMNS = [f.name for f in SILVER_ROUTES_SCHEMA.fields if f.name != "date"] + ["date"]
READING_COLUMNS = [f.name for f in SILVER_READINGS_SCHEMA.fields]


# -- Bronze -> Silver -------------------------------------------------------

def load_sensor_silver(spark: SparkSession, batches: DataFrame, silver_path: str) -> DataFrame:
    """Parse landed sensor files and write Silver readings by event date and
    arrival day. ``batches`` holds whole arrival days: loading a day again
    replaces what it brought before, and late readings join the rows that their
    event date has already. Returns the written table."""
    arrivals = batches.select("batch_id", F.date_format("arrived_at", "yyyy-MM-dd").alias("arrived"))
    rows = parse_sensor_files(batches).join(arrivals, "batch_id")
    write_partitioned(rows.select(*READING_COLUMNS, "arrived"), silver_path, ["date", "arrived"])
    return read_partitioned(spark, silver_path, SILVER_READINGS_SCHEMA)


def load_route_silver(spark: SparkSession, route_results: DataFrame, silver_path: str,
                      run_date: str | None = None) -> DataFrame:
    rows = re_.silver_route_results(route_results, run_date)
    write_partitioned(rows.select(*ROUTE_COLUMNS), silver_path, ["date"])
    return read_partitioned(spark, silver_path, SILVER_ROUTES_SCHEMA)


def bronze_sensor_files_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every landed sensor file into the Silver readings table."""
    out = os.path.join(job_folder(spark, "silver_readings"), "sensor_readings")
    return load_sensor_silver(spark, read_table(spark, tables_dir, "sensor_batches"), out).select(*READING_COLUMNS)


def route_results_to_silver(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Land route summaries in the Silver route table by their own date."""
    out = os.path.join(job_folder(spark, "silver_routes"), "route_results")
    return load_route_silver(spark, read_table(spark, tables_dir, "route_results"), out, run_date).select(
        *[c for c in ROUTE_COLUMNS if c != "date"][:3], "date", *[c for c in ROUTE_COLUMNS if c != "date"][3:])


# -- Landing files of both streams -> Silver ----------------------------------

def landed_route_results(files: DataFrame) -> DataFrame:
    """Route summaries in landed files of one JSON object per line, each once
    however often it landed, with the first day it ``arrived``."""
    return typed_routes(route_objects(files))


def route_objects(files: DataFrame) -> DataFrame:
    return landed_objects(landed_stream(files, "route-results/"), ["file_id", "arrived"], ROUTE_COLUMNS, one_per_line)


def typed_routes(objects: DataFrame) -> DataFrame:
    return first_landing(objects.where("circuit_id is not null and date is not null").select(
        "arrived", *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SILVER_ROUTES_SCHEMA]))


def first_landing(routes: DataFrame) -> DataFrame:
    return routes.groupBy(*ROUTE_COLUMNS).agg(F.min("arrived").alias("arrived"))


def landed_stream(files: DataFrame, prefix: str) -> DataFrame:
    return files.where(F.col("path").startswith(prefix)).withColumn("arrived", F.date_format("arrived_at", "yyyy-MM-dd"))


def landed_route_results_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load landed route summaries into the Silver route table by their own date."""
    out = os.path.join(job_folder(spark, "landed_routes"), "route_results")
    rows = landed_route_results(read_table(spark, tables_dir, "lake_files"))
    write_partitioned(rows.select(*ROUTE_COLUMNS), out, ["date"])
    return spark.read.schema(SILVER_ROUTES_SCHEMA).parquet(out).select(*ROUTE_COLUMNS[:3], "date", *ROUTE_COLUMNS[3:-1])


def load_landed_files(spark: SparkSession, files: DataFrame, silver_root: str) -> None:
    """Add whole arrival days of landing files to the Silver readings and routes.

    Rows are stored by their own date and arrival day, so late rows join their
    date, loading a day again replaces only what it brought, and days can be
    loaded one by one or together, in any order."""
    found = {"sensor": landed_objects(landed_stream(files, "sensor-readings/"), ["file_id", "arrived"], FIELDS), "route": route_objects(files)}
    for stream, objects in found.items():
        # Files are read once; their outcomes are stored before anything else can fail.
        landing = os.path.join(silver_root, "landing", stream)
        write_partitioned(objects, landing, ["arrived"])
        days = [r[0] for r in files.select(F.date_format("arrived_at", "yyyy-MM-dd")).distinct().collect()]
        objects = spark.read.schema(objects.schema).parquet(landing).where(F.col("arrived").isin(days))
        write_partitioned(file_outcomes(objects, "file_id", "arrived").withColumn("stream", F.lit(stream)),
                          os.path.join(silver_root, "file_report"), ["stream", "arrived"])
        # A record that lands on several days is stored for each of them and counts for the first.
        rows = typed_readings(objects, ["file_id", "arrived"], F.col("arrived")) if stream == "sensor" else typed_routes(objects)
        write_partitioned(rows, os.path.join(silver_root, stream), ["date", "arrived"])


FILE_REPORT_SCHEMA = "file_id bigint, stream string, outcome string, records bigint, broken bigint"


def stored_file_report(spark: SparkSession, silver_root: str) -> DataFrame:
    """How reading each landed file went."""
    return spark.read.schema(FILE_REPORT_SCHEMA).parquet(os.path.join(silver_root, "file_report")).select(
        *[c.split()[0] for c in FILE_REPORT_SCHEMA.split(", ")])


def landed_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landing files into Silver and report for each whether it was complete."""
    out = job_folder(spark, "landed_files")
    load_landed_files(spark, read_table(spark, tables_dir, "lake_files"), out)
    return stored_file_report(spark, out)


def landed_counts(spark: SparkSession, silver_root: str) -> DataFrame:
    """Rows that each arrival day added to each date, and what the date held after it."""
    sensor = spark.read.schema("date string, arrived string").parquet(os.path.join(silver_root, "sensor"))
    schema = T.StructType([*SILVER_ROUTES_SCHEMA, T.StructField("arrived", T.StringType())])
    route = spark.read.schema(schema).parquet(os.path.join(silver_root, "route"))
    rows = sensor.select(F.lit("sensor").alias("stream"), "arrived", "date").unionByName(
        first_landing(route).select(F.lit("route").alias("stream"), "arrived", "date"))
    added = rows.groupBy("stream", F.col("arrived").cast("date").alias("run_date"), "date").agg(F.count(F.lit(1)).alias("new_rows"))
    so_far = Window.partitionBy("stream", "date").orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.withColumn("day_rows", F.sum("new_rows").over(so_far))


def lake_catchup_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landing files and report what each arrival day added to every date."""
    out = job_folder(spark, "landed_files")
    load_landed_files(spark, read_table(spark, tables_dir, "lake_files"), out)
    return landed_counts(spark, out)


# -- Rolling trend table ----------------------------------------------------

TREND_WINDOW_DAYS = 30


def merge_trend(spark: SparkSession, route_results: DataFrame, table_path: str, run_date: str) -> DataFrame:
    """Merge the trend rows of the 30 days ending at ``run_date`` into the
    stored table: rows of those days are replaced and newer days stay. The table
    keeps the 30 days up to its newest date. Re-running a date leaves it unchanged."""
    end = F.lit(run_date).cast("date")
    d = F.col("date").try_cast("date")
    in_window = (d > F.date_sub(end, TREND_WINDOW_DAYS)) & (d <= end)
    fresh = re_.circuit_efficiency_trend(route_results.where(in_window)).select(
        *[f.name for f in TREND_SCHEMA.fields])
    merged = fresh
    if path_exists(spark, table_path):
        old = read_partitioned(spark, table_path, TREND_SCHEMA)
        merged = fresh.unionByName(old.join(fresh.select("circuit_id", "date"), ["circuit_id", "date"], "left_anti"))
        newest = F.greatest(end, old.select(F.max(d)).scalar())
        merged = merged.where(d > F.date_sub(newest, TREND_WINDOW_DAYS))
    # Materialise before replacing the table it was read from; the merged
    # window is bounded (30 days x circuits).
    merged = merged.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "static")
        .partitionBy("date").parquet(table_path))
    return read_partitioned(spark, table_path, TREND_SCHEMA)


def trend_history_merge(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Merge the trend table for ``run_date`` (default: the latest landed date)."""
    results = read_table(spark, tables_dir, "route_results")
    if run_date is None:
        run_date = _latest_date(results)
    table = os.path.join(job_folder(spark, "trend_history"), "circuit_trends")
    trend = merge_trend(spark, results.where(F.col("date") <= run_date), table, run_date)
    return trend.select("circuit_id", "date", *[f.name for f in TREND_SCHEMA.fields if f.name not in ("circuit_id", "date")])


def _latest_date(route_results: DataFrame) -> str:
    """Latest record date: one scalar for the job's parameters."""
    row = route_results.select(F.max(F.col("date").try_cast("date")).cast("string")).first()
    return row[0]


# -- Retention --------------------------------------------------------------

RETENTION = {
    # table: (timestamp column, days) ; routes and connections use their own expiry fields
    "sensor_messages": ("received_at", 30),
    "sensor_batches": ("arrived_at", 365),
    "route_results": ("received_at", 365),
}


def expired(name: str, df: DataFrame, as_of: Column) -> Column:
    """Predicate of rows whose expiry is at or before ``as_of``."""
    if name in RETENTION:
        col, days = RETENTION[name]
        return (F.col(col) + F.make_interval(days=F.lit(days))) <= as_of
    if name == "routes":
        return F.coalesce((F.col("status") == "superseded") & F.col("expires_at").isNotNull()
                          & (F.col("expires_at") <= F.unix_seconds(as_of)), F.lit(False))
    if name == "connections":
        return F.coalesce(F.col("ttl") <= F.unix_seconds(as_of), F.lit(False))
    raise ValueError(name)


RETENTION_TABLES = ("sensor_messages", "sensor_batches", "route_results", "routes", "connections")


def retention_counts(tables: dict[str, DataFrame], as_of: Column) -> DataFrame:
    parts = [df.agg(F.lit(name).alias("table_name"),
                    F.count_if(~expired(name, df, as_of)).alias("kept"),
                    F.count_if(expired(name, df, as_of)).alias("dropped"))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_retention(tables: dict[str, DataFrame], as_of: Column, out_dir: str) -> None:
    """Write each table without its expired rows below ``out_dir`` (copy on write)."""
    for name, df in tables.items():
        df.where(~expired(name, df, as_of)).write.mode("overwrite").parquet(os.path.join(out_dir, f"{name}.parquet"))


def retention_purge(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Rows kept and dropped per table at ``as_of`` (default: latest arrival)."""
    tables = {n: read_table(spark, tables_dir, n) for n in RETENTION_TABLES}
    at = (F.lit(as_of).cast("timestamp") if as_of
          else tables["sensor_messages"].select(F.max("received_at")).scalar())
    return retention_counts(tables, at)


# -- Nightly refresh and catch-up -------------------------------------------

def arrived_on(arrival: Column, dates: list[str]) -> Column:
    """Whether a row arrived on one of ``dates``, as ranges that a Parquet scan can skip by."""
    day = lambda d: F.lit(d).cast("date").cast("timestamp")
    return (arrival >= day(min(dates))) & (arrival < F.date_add(F.lit(max(dates)).cast("date"), 1).cast("timestamp")) & (
        F.date_format(arrival, "yyyy-MM-dd").isin(dates))


def nightly_refresh(spark: SparkSession, tables_dir: str, out_root: str, run_dates: list[str]) -> DataFrame:
    """One nightly run over a set of dates (one date normally, all missed
    dates after an outage): Bronze -> Silver for the files that arrived on
    those dates, every report section for those event dates, the trend table,
    each written partitioned by date (re-run safe). Returns the row count of
    every section written."""
    batches = read_table(spark, tables_dir, "sensor_batches")
    messages = read_table(spark, tables_dir, "sensor_messages")
    silver = load_sensor_silver(spark, batches.where(arrived_on(F.col("arrived_at"), run_dates)),
                                os.path.join(out_root, "silver", "sensor_readings"))
    newest_asked = max(run_dates)
    # Readings come up to days late: every date that the new arrivals touch is reported anew.
    came = messages.where(arrived_on(F.col("received_at"), run_dates))
    event_day = F.date_format(event_time(F.col("timestamp"), F.col("received_at")), "yyyy-MM-dd")
    run_dates = sorted({*run_dates, *(r[0] for r in came.select(event_day).distinct().collect() if r[0])})
    results = read_table(spark, tables_dir, "route_results")
    load_route_silver(spark, results.where(F.col("date").isin(run_dates)),
                      os.path.join(out_root, "silver", "route_results"))
    containers = read_table(spark, tables_dir, "containers")
    cds = container_day_stats(messages, containers).where(F.col("date").cast("string").isin(run_dates))
    cds = cds.checkpoint(eager=True)
    circuits = fr.circuit_day_stats(cds)
    eff = re_.latest_run_route_efficiency(results.where(F.col("date").isin(run_dates)))
    fits = pr.logit_fit(messages, containers).where(F.col("date").cast("string").isin(run_dates))
    hourly = fr.hourly_fill_pattern(messages).where(F.col("date").cast("string").isin(run_dates))
    grouped, ranked = re_.efficiency_by_zone_and_shift(eff, containers), re_.top_and_bottom_circuits(eff)
    sections = {
        "by_container": cds, "by_circuit": circuits, "by_zone": fr.zone_day_stats(cds),
        "by_shift": fr.shift_day_stats(cds), "summary": fr.day_summary(cds), "hourly_pattern": hourly,
        "hotspots": fr.fill_hotspots(circuits), "battery_alerts": fr.battery_alerts(cds),
        "temperature_alerts": fr.temperature_alerts(cds), "heatmap_data": fr.heatmap_points(cds),
        "predictions": pr.collection_urgency(fits),
        "route_by_circuit": eff, "route_summary": re_.efficiency_summary(eff),
        "route_by_zone": grouped.where("grouping = 'zone'"), "route_by_shift": grouped.where("grouping = 'shift'"),
        "top_improving": ranked.where("list = 'top'"), "needs_attention": ranked.where("list = 'attention'"),
        "route_trends": re_.circuit_efficiency_trend(results.where(F.col("date").isin(run_dates))),
    }
    counts = []
    for name, df in sections.items():
        dated = df.withColumn("date", F.col("date").cast("string"))
        write_partitioned(dated, os.path.join(out_root, "gold", name), ["date"])
        counts.append(spark.read.schema(dated.schema).parquet(os.path.join(out_root, "gold", name)).groupBy(
            F.col("date").cast("string").alias("date")).count().withColumn("section", F.lit(name)))
    # Successive merges d1 < d2 < ... end in the same table as one merge at the
    # last date, so a catch-up over many dates merges once. A wrong device clock
    # can touch any date, so the window ends at the newest date that was asked for.
    merge_trend(spark, results.where(F.col("date") <= newest_asked), os.path.join(out_root, "gold", "trends"), newest_asked)
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    silver_n = silver.groupBy("date").count().withColumn("section", F.lit("silver_readings"))
    return out.unionByName(silver_n).where(F.col("date").isin(run_dates)).select(
        "section", "date", F.col("count").alias("rows"))


def nightly_section_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the nightly refresh for all dates and count the rows of every report
    section under each date, also sections that have none."""
    arrived = read_table(spark, tables_dir, "sensor_messages").select(F.date_format("received_at", "yyyy-MM-dd").alias("date"))
    planned = read_table(spark, tables_dir, "route_results").select("date")
    dates = [r[0] for r in arrived.union(planned).where("date is not null").distinct().collect()]
    found = nightly_refresh(spark, tables_dir, job_folder(spark, "all_nights"), dates).where(
        ~F.col("section").isin("by_container", "silver_readings"))
    found = found.checkpoint()
    every = found.select("date").distinct().select("date", F.explode(F.array(*[F.lit(s) for s in REPORT_SECTIONS])).alias("section"))
    return every.join(found, ["date", "section"], "left").select("date", "section", F.coalesce("rows", F.lit(0)).alias("rows"))


REPORT_SECTIONS = ("summary", "by_circuit", "by_zone", "by_shift", "hourly_pattern", "hotspots", "heatmap_data",
                   "battery_alerts", "temperature_alerts", "predictions", "route_summary", "route_by_circuit",
                   "route_by_zone", "route_by_shift", "top_improving", "needs_attention", "route_trends")


def nightly_analytics_refresh(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Nightly run for ``run_date`` (default: the latest date of landed route
    summaries, the last complete operating day of the data)."""
    if run_date is None:
        run_date = _latest_date(read_table(spark, tables_dir, "route_results"))
    return nightly_refresh(spark, tables_dir, job_folder(spark, "nightly"), [run_date])


def default_run_date(messages: DataFrame, today: str | None = None) -> str:
    """Yesterday in UTC relative to ``today`` (default: the latest arrival day)."""
    if today is not None:
        return messages.sparkSession.sql(f"SELECT CAST(date_sub(DATE'{today}', 1) AS STRING)").first()[0]
    return messages.select(F.date_sub(F.to_date(F.max("received_at")), 1).cast("string")).first()[0]


def missed_dates(ledger: DataFrame | None, first: Column, last: Column, spark: SparkSession) -> DataFrame:
    """Dates in [first, last] not yet in the processed-dates ledger."""
    days = spark.range(1).select(F.explode(F.sequence(first, last)).alias("_d")).select(
        F.col("_d").cast("string").alias("run_date"))
    return days if ledger is None else days.join(ledger, "run_date", "left_anti")


def run_catchup(spark: SparkSession, tables_dir: str, out_root: str, today: str | None = None,
                run_date: str | None = None) -> DataFrame:
    """Nightly entry point: an explicit ``run_date``, else every date from the
    first landed day up to yesterday that the ledger has not seen, all
    processed in one run. Returns the ledger."""
    ledger_path = os.path.join(out_root, "ledger")
    ledger = spark.read.parquet(ledger_path) if path_exists(spark, ledger_path) else None
    if run_date is not None:
        todo = [run_date]
    else:
        batches = read_table(spark, tables_dir, "sensor_batches")
        first = batches.select(F.min(F.to_date("arrived_at"))).scalar()
        yesterday = F.lit(default_run_date(read_table(spark, tables_dir, "sensor_messages"), today)).cast("date")
        todo = [r[0] for r in missed_dates(ledger, first, yesterday, spark).orderBy("run_date").collect()]
    if todo:
        nightly_refresh(spark, tables_dir, out_root, todo)
        done = spark.createDataFrame([(d,) for d in todo], "run_date string")
        done.withColumn("processed_at", F.current_timestamp()).write.mode("append").parquet(ledger_path)
    return spark.read.parquet(ledger_path) if path_exists(spark, ledger_path) else spark.createDataFrame(
        [], "run_date string, processed_at timestamp")


def missed_days_catchup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch-up run into a fresh output folder: processes every missed date once."""
    return run_catchup(spark, tables_dir, job_folder(spark, "catchup"))
