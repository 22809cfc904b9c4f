-- Per (date, container): reading statistics rounded to 1 decimal, with the
-- container's circuit, zone, shift and position (DuckDB dialect; UTC dates).
WITH m AS (
  SELECT DISTINCT message_id, received_at, container_id, "timestamp", fill_level, battery, temperature
  FROM sensor_messages WHERE container_id IS NOT NULL
), e AS (
  SELECT *, CAST(COALESCE(
      CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})$')
           THEN TRY_CAST("timestamp" AS TIMESTAMPTZ) END, received_at) AT TIME ZONE 'UTC' AS DATE) AS date
  FROM m
), s AS (
  SELECT date, container_id, count(*) AS readings,
    coalesce(round(avg(CAST(fill_level AS DECIMAL(24,8))), 1), 0.0) AS avg_fill,
    coalesce(round(max(fill_level), 1), 0.0) AS max_fill,
    coalesce(round(min(fill_level), 1), 0.0) AS min_fill,
    coalesce(round(avg(CAST(battery AS DECIMAL(24,8))), 1), 0.0) AS avg_battery,
    coalesce(round(min(battery), 1), 0.0) AS min_battery,
    coalesce(round(avg(CAST(temperature AS DECIMAL(24,8))), 1), 0.0) AS avg_temp,
    coalesce(round(max(temperature), 1), 0.0) AS max_temp
  FROM e GROUP BY date, container_id
)
SELECT s.date, s.container_id, coalesce(c.circuit_id, '') AS circuit_id, coalesce(c.zone, 'unknown') AS zone,
  coalesce(c.shift, '') AS shift, coalesce(CAST(c.latitude AS DOUBLE), 0.0) AS latitude,
  coalesce(CAST(c.longitude AS DOUBLE), 0.0) AS longitude, s.readings, s.avg_fill, s.max_fill, s.min_fill,
  s.avg_battery, s.min_battery, s.avg_temp, s.max_temp
FROM s LEFT JOIN containers c ON s.container_id = c.container_id
