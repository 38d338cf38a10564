-- Rows before, removed and after per table when decommissioned transformers and their dependants are purged.
WITH gone AS (SELECT transformer_id FROM transformers WHERE status = 'decommissioned'),
gm AS (SELECT meter_id FROM meters WHERE transformer_id IN (SELECT transformer_id FROM gone)),
c AS (
  SELECT 'transformers' AS table_name, (SELECT count(*) FROM transformers) AS b,
         (SELECT count(*) FROM transformers WHERE transformer_id IN (SELECT transformer_id FROM gone)) AS r
  UNION ALL SELECT 'meters', (SELECT count(*) FROM meters),
         (SELECT count(*) FROM meters WHERE transformer_id IN (SELECT transformer_id FROM gone))
  UNION ALL SELECT 'meter_readings', (SELECT count(*) FROM meter_readings),
         (SELECT count(*) FROM meter_readings WHERE meter_id IN (SELECT meter_id FROM gm))
  UNION ALL SELECT 'transformer_readings', (SELECT count(*) FROM transformer_readings),
         (SELECT count(*) FROM transformer_readings WHERE transformer_id IN (SELECT transformer_id FROM gone))
  UNION ALL SELECT 'incident_reports', (SELECT count(*) FROM incident_reports),
         (SELECT count(*) FROM incident_reports WHERE transformer_id IN (SELECT transformer_id FROM gone))
  UNION ALL SELECT 'alert_resolutions', (SELECT count(*) FROM alert_resolutions),
         (SELECT count(*) FROM alert_resolutions WHERE meter_id IN (SELECT meter_id FROM gm))
)
SELECT table_name, b::BIGINT AS rows_before, r::BIGINT AS rows_removed, (b - r)::BIGINT AS rows_after FROM c
