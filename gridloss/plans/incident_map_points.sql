-- Map points of recent located incidents.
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
, s AS (SELECT *, CASE WHEN district IS NOT NULL AND district <> '' AND province IS NOT NULL AND province <> '' THEN district || ', ' || province WHEN district IS NOT NULL AND district <> '' THEN district WHEN address IS NOT NULL AND address <> '' THEN (CASE WHEN length(address) > 50 THEN substring(address, 1, 50) || '...' ELSE address END) ELSE 'Location not specified' END AS summary FROM inc WHERE incident_date >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 30 DAY AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT report_id, 'incident' AS type, transformer_id, latitude, longitude, incident_date AS date,
  'Theft Incident: ' || theft_type AS title, theft_type || ' detected at ' || summary AS description,
  CASE WHEN estimated_loss_usd > 1000 THEN 'high' ELSE 'medium' END AS severity, estimated_loss_usd, status,
  {'incident_id': report_id, 'theft_type': theft_type, 'detection_method': detection_method, 'confidence_score': confidence_score, 'location': summary} AS popup
FROM s
