"""Jobs over the operational state tables: circuit lists, fleet indicators,
route listings and route rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binsight.operators import fleet_state as fs
from binsight.operators import route_views as rv
from binsight.operators.truck_positions import expected_positions
from binsight.session import job_folder
from binsight.sources.tables import read_table


def _containers(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "containers")


def _routes(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "routes")


def _latest_instant(df: DataFrame, col: str):
    """Latest instant of a table column as a scalar subquery (default 'now' of a job)."""
    return df.select(F.max(col)).scalar()


def circuit_list_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.circuit_list_stats(_containers(spark, tables_dir))


def fleet_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.fleet_kpis(fs.circuit_list_stats(_containers(spark, tables_dir)),
                         read_table(spark, tables_dir, "trucks"))


def fill_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.fill_distribution(fs.circuit_list_stats(_containers(spark, tables_dir)))


def kpis_by_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.kpis_by_shift(_containers(spark, tables_dir))


def top_circuits_by_need(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.top_circuits_by_need(fs.circuit_list_stats(_containers(spark, tables_dir)),
                                   rv.active_routes_comparison(_routes(spark, tables_dir)))


def containers_in_fill_band(spark: SparkSession, tables_dir: str, circuits: list[str] | None = None,
                            shift: str | None = None, band: str = "full") -> DataFrame:
    return fs.containers_in_fill_band(_containers(spark, tables_dir), circuits, shift, band)


def trucks_by_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.trucks_by_circuit(read_table(spark, tables_dir, "trucks"))


def fill_class_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fs.fill_class_labels(_containers(spark, tables_dir))


def shift_circuits(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-15T12:00:00Z") -> DataFrame:
    return fs.shift_circuits(_containers(spark, tables_dir), F.lit(as_of).cast("timestamp"))


def qualification_report(spark: SparkSession, tables_dir: str, min_mandatory: int = 5) -> DataFrame:
    return fs.qualification_report(_containers(spark, tables_dir), min_mandatory)


def stratified_fill_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.6,
                           min_mandatory: int = 5, fill_pct: float = 75.0, salt: str = "42") -> DataFrame:
    return fs.stratified_fill_sample(_containers(spark, tables_dir), fraction, min_mandatory, fill_pct, salt)


def route_display_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.route_display_labels(_routes(spark, tables_dir))


def active_routes_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.active_routes_comparison(_routes(spark, tables_dir))


def circuit_route_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.circuit_route_totals(_routes(spark, tables_dir))


def new_routes_since_poll(spark: SparkSession, tables_dir: str, t1: str | None = None,
                          t2: str | None = None) -> DataFrame:
    """Routes new between two polls; by default the polls are one hour apart,
    the second at the latest route creation."""
    routes = _routes(spark, tables_dir)
    created = F.try_to_timestamp(F.col("created_at"))
    last = routes.select(F.max(created)).scalar()
    t2c = F.lit(t2).cast("timestamp") if t2 else last
    t1c = F.lit(t1).cast("timestamp") if t1 else t2c - F.expr("INTERVAL 1 HOUR")
    return rv.new_routes_since_poll(routes, t1c, t2c)


def route_supersede(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    routes = _routes(spark, tables_dir)
    at = F.lit(as_of).cast("timestamp") if as_of else routes.select(
        F.max(F.try_to_timestamp(F.col("created_at")))).scalar()
    return rv.route_supersede(routes, at)


def route_stop_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.route_stop_progress(_routes(spark, tables_dir), read_table(spark, tables_dir, "driver_actions"))


def route_backfill_records(spark: SparkSession, tables_dir: str, status: str = "all") -> DataFrame:
    return rv.route_backfill_records(_routes(spark, tables_dir), status)


def route_leg_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.route_leg_metrics(_routes(spark, tables_dir))


def route_geometry_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.route_geometry_export(_routes(spark, tables_dir))


def route_shift_window_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.route_shift_window_fit(_routes(spark, tables_dir), _containers(spark, tables_dir))


def route_plan_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rv.route_plan_checks(_routes(spark, tables_dir), read_table(spark, tables_dir, "trucks"))


def driver_route_notifications(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Route summary per live driver connection; ``as_of`` defaults to the
    latest time a driver bound to a circuit connected."""
    connections = read_table(spark, tables_dir, "connections")
    at = F.lit(as_of).cast("timestamp") if as_of else _latest_instant(
        connections.where(F.col("circuit_id").isNotNull()), "connected_at")
    return rv.driver_route_notifications(_routes(spark, tables_dir), connections, at)


def route_polyline_markers(spark: SparkSession, tables_dir: str, spacing_m: float = 250.0) -> DataFrame:
    return rv.route_polyline_markers(_routes(spark, tables_dir), spacing_m)


def line_point_markers(spark: SparkSession, tables_dir: str, spacing_m: float = 250.0) -> DataFrame:
    return rv.line_point_markers(_routes(spark, tables_dir), spacing_m)


def circuit_operations_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each circuit's containers, trucks and active routes, written as one JSON document per line."""
    out = rv.circuit_operations(_containers(spark, tables_dir), read_table(spark, tables_dir, "trucks"), _routes(spark, tables_dir))
    path = job_folder(spark, "circuit_operations")
    out.write.option("ignoreNullFields", "false").json(path)
    return spark.read.schema(out.schema).json(path)


def expected_truck_positions(spark: SparkSession, tables_dir: str, step_s: int = 300) -> DataFrame:
    """Where each truck on an active route should be every ``step_s`` seconds."""
    return expected_positions(_routes(spark, tables_dir), step_s)
