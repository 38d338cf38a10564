-- District hotspots computed from scratch from accepted incidents.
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
, cen AS (
  SELECT district, province,
    round(avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END), 8)::DECIMAL(10, 8) AS center_latitude,
    round(avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END), 8)::DECIMAL(11, 8) AS center_longitude
  FROM transformers
  WHERE district IS NOT NULL AND district <> '' AND province IS NOT NULL AND province <> ''
  GROUP BY district, province
), c AS (
  SELECT district, province, count(*) AS n,
    count_if(incident_date >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 30 DAY) AS n30,
    count_if(incident_date >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 90 DAY) AS n90,
    sum(coalesce(estimated_loss_usd, 0.0e0)) AS loss, max(incident_date) AS last
  FROM inc WHERE district IS NOT NULL AND district <> '' AND province IS NOT NULL AND province <> ''
  GROUP BY district, province
)
SELECT cen.district, cen.province, cen.district || ' Area' AS area_name, center_latitude, center_longitude,
  NULL::DOUBLE AS radius_km, coalesce(n, 0)::BIGINT AS total_incidents,
  coalesce(n30, 0)::BIGINT AS incidents_last_30_days, coalesce(n90, 0)::BIGINT AS incidents_last_90_days,
  CASE WHEN coalesce(n30, 0) >= 10 THEN 'critical' WHEN coalesce(n30, 0) >= 5 THEN 'high'
       WHEN coalesce(n30, 0) >= 2 THEN 'medium' ELSE 'low' END AS risk_level,
  coalesce(loss, 0.0e0) AS total_estimated_loss_usd,
  CASE WHEN coalesce(n, 0) > 0 THEN coalesce(loss, 0.0e0) / n ELSE 0.0e0 END AS average_loss_per_incident,
  last AS last_incident_date
FROM cen LEFT JOIN c ON cen.district = c.district AND cen.province = c.province
