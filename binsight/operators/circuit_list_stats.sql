-- Circuit list from the state table (DuckDB dialect).
SELECT circuit_id, count(*) AS total_containers,
  count(*) FILTER (WHERE needs_collection) AS needs_collection,
  coalesce(round(avg(fill_level), 1), 0.0) AS avg_fill_level,
  count(*) FILTER (WHERE fill_level < 30) AS fill_below_30,
  count(*) FILTER (WHERE fill_level >= 30 AND fill_level < 60) AS fill_30_60,
  count(*) FILTER (WHERE fill_level >= 60 AND fill_level < 80) AS fill_60_80,
  count(*) FILTER (WHERE fill_level >= 80) AS fill_above_80
FROM containers WHERE circuit_id IS NOT NULL AND circuit_id <> ''
GROUP BY circuit_id
