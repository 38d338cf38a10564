-- Stored transformers plus a default row for each id telemetry or meters name but the table lacks.
WITH mentioned AS (
  SELECT transformer_id FROM transformer_readings WHERE transformer_id IS NOT NULL
  UNION SELECT transformer_id FROM meters WHERE transformer_id IS NOT NULL
)
SELECT transformer_id, capacity_kva, status, district, province, created_at, updated_at FROM transformers
UNION ALL
SELECT transformer_id, 100.0e0, 'active', NULL::VARCHAR, NULL::VARCHAR,
  TIMESTAMPTZ '2025-04-01 00:00:00+00', TIMESTAMPTZ '2025-04-01 00:00:00+00'
FROM mentioned WHERE transformer_id NOT IN (SELECT transformer_id FROM transformers WHERE transformer_id IS NOT NULL)
