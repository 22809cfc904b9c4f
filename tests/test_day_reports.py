"""Reports merged from stored partial sums against a full recalculation."""

import pytest
from pyspark.sql import functions as F

from binsight.operators import fill_reports
from binsight.operators.readings import merged_sums, partial_sums, statistics
from binsight.plans import day_reports

SUMMARY = ["total_readings", "containers_reporting", "avg_fill", "overflowing", "underutilized", "battery_alerts", "temperature_alerts"]


def test_merged_sums_equal_those_of_all_readings(spark):
    rows = [("a", k, v, None if v is None else v / 3, 20.05) for k, v in enumerate([0.05, 99.95, None, 12.35, 12.25])] + [("b", 0, None, None, None)]
    readings = spark.createDataFrame(rows, "container_id string, part int, fill_level double, battery double, temperature double")
    whole = statistics(partial_sums(readings, "container_id"))
    parts = statistics(merged_sums(partial_sums(readings, "container_id", "part"), "container_id"))
    got = {r.container_id: r for r in whole.collect()}
    assert got == {r.container_id: r for r in parts.collect()}
    assert (got["a"].readings, got["a"].avg_fill, got["a"].min_fill, got["a"].avg_temp) == (5, 31.2, 0.1, 20.1)
    assert list(got["b"])[1:] == [1] + [0.0] * 7


@pytest.fixture()
def landed(spark, tables):
    return spark.read.parquet(f"{tables}/lake_files.parquet"), spark.read.parquet(f"{tables}/containers.parquet")


def test_nights_in_any_order_end_like_one_load(spark, landed, scratch_dir):
    files, containers = landed
    days = [r[0] for r in files.select(F.to_date("arrived_at").alias("day")).distinct().orderBy("day").limit(4).collect()]
    files = files.where(F.to_date("arrived_at").isin(days))
    day_reports.refresh_day_reports(spark, files, containers, f"{scratch_dir}/once")
    for day in (days[2], days[0], days[3], days[1], days[0]):
        day_reports.refresh_day_reports(spark, files.where(F.to_date("arrived_at") == day), containers, f"{scratch_dir}/nightly")
    rows = lambda frame: sorted(map(str, frame.collect()))
    once, nightly = (day_reports.stored_revisions(spark, f"{scratch_dir}/{n}") for n in ("once", "nightly"))
    assert rows(once) == rows(nightly) and once.count() > len(days)
    by_circuit = lambda n: spark.read.parquet(f"{scratch_dir}/{n}/reports/by_circuit")
    assert rows(by_circuit("once")) == rows(by_circuit("nightly"))

    # The last revision of each date is the report over all its readings.
    silver = spark.read.parquet(f"{scratch_dir}/once/sensor").withColumn("date", F.col("date").cast("string"))
    full = fill_reports.day_summary(statistics(partial_sums(silver, "date", "container_id")))
    last = once.groupBy("date").agg(F.max_by(F.struct(*SUMMARY), "revision").alias("s")).select("date", "s.*")
    assert rows(last) == rows(full.select("date", *SUMMARY))
