-- Latest planning run per (date, circuit) against its baseline (DuckDB dialect).
WITH r AS (
  SELECT DISTINCT route_id, circuit_id, truck_id, date, created_at, baseline_distance_m, total_distance_m,
    baseline_duration_s, total_duration_s, baseline_stops, optimized_stops, stops_skipped,
    distance_improvement_pct, duration_improvement_pct, solver, solver_status
  FROM route_results
), l AS (
  SELECT *, max(substr(created_at, 1, 16)) OVER (PARTITION BY date, circuit_id) AS last_run FROM r
), g AS (
  SELECT date, circuit_id, count(*) AS trucks, sum(total_distance_m) AS optimized_distance_m,
    max(baseline_distance_m) AS baseline_distance_m, sum(total_duration_s) AS optimized_duration_s,
    max(baseline_duration_s) AS baseline_duration_s, sum(optimized_stops) AS optimized_stops,
    max(baseline_stops) AS baseline_stops
  FROM l WHERE substr(created_at, 1, 16) = last_run AND baseline_distance_m > 0
  GROUP BY date, circuit_id
)
SELECT date, circuit_id,
  CASE WHEN regexp_matches(upper(circuit_id), '_D[UI]_') THEN 'east'
       WHEN regexp_matches(upper(circuit_id), '_R[UI]_') THEN 'west' ELSE 'unknown' END AS zone,
  trucks, optimized_distance_m, baseline_distance_m, optimized_duration_s, baseline_duration_s,
  optimized_stops, baseline_stops,
  CASE WHEN baseline_distance_m > 0 THEN round(CAST(baseline_distance_m - optimized_distance_m AS DECIMAL(30,6)) * 100
       / CAST(baseline_distance_m AS DECIMAL(30,6)), 1) ELSE 0.0 END AS distance_pct,
  CASE WHEN baseline_duration_s > 0 THEN round(CAST(baseline_duration_s - optimized_duration_s AS DECIMAL(30,6)) * 100
       / CAST(baseline_duration_s AS DECIMAL(30,6)), 1) ELSE 0.0 END AS duration_pct,
  greatest(0, coalesce(baseline_stops - optimized_stops, 0)) AS stops_skipped,
  round(CAST(baseline_distance_m - optimized_distance_m AS DECIMAL(24,3)) / 1000, 1) AS saved_km,
  round(CAST(baseline_duration_s - optimized_duration_s AS DECIMAL(24,3)) / 60, 1) AS saved_min
FROM g
