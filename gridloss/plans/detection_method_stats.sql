-- Incident count and mean confidence per detection method over the last 90 days.
WITH rep AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY report_id ORDER BY reported_at) AS rn FROM incident_reports)
  WHERE rn = 1
), inc AS (
  SELECT r.report_id, r.transformer_id, r.incident_date, r.theft_type, r.detection_method,
    r.confidence_score, r.estimated_loss_kwh, r.estimated_loss_usd,
    t.latitude, t.longitude, t.address, t.district, t.province, 'reported' AS status,
    r.investigation_notes, r.reported_at AS created_at
  FROM rep r JOIN transformers t ON r.transformer_id = t.transformer_id
  WHERE r.incident_date IS NOT NULL AND r.theft_type IS NOT NULL AND r.detection_method IS NOT NULL
    AND r.confidence_score IS NOT NULL AND NOT isnan(r.confidence_score)
)
SELECT detection_method, count(*)::BIGINT AS count, avg(confidence_score) AS avg_confidence FROM inc WHERE incident_date >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 90 DAY GROUP BY detection_method ORDER BY count DESC, detection_method
