-- One-row location summary: coordinate coverage and hotspots by stored risk level.
WITH t AS (
  SELECT count(*)::BIGINT AS total_transformers,
         count_if(latitude IS NOT NULL AND longitude IS NOT NULL)::BIGINT AS transformers_with_coordinates
  FROM transformers
), h AS (
  SELECT count(*)::BIGINT AS total_hotspots, count_if(risk_level = 'critical')::BIGINT AS critical_hotspots,
         count_if(risk_level = 'high')::BIGINT AS high_risk_hotspots
  FROM hotspots
)
SELECT total_transformers, transformers_with_coordinates,
  CASE WHEN total_transformers > 0
       THEN round(transformers_with_coordinates::DECIMAL(38, 10) * 100 / total_transformers, 1)::DOUBLE
       ELSE 0.0e0 END AS coverage_percentage,
  total_hotspots, critical_hotspots, high_risk_hotspots
FROM t, h
