-- Stored hotspots upserted with all accepted incidents as one batch.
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
, c AS (
  SELECT district, province, district || ' Area' AS area_name, count(*) AS n,
    count_if(incident_date >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 30 DAY) AS n30,
    count_if(incident_date >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 90 DAY) AS n90,
    sum(coalesce(estimated_loss_usd, 0.0e0)) AS loss, max(incident_date) AS last,
    arg_min({'lat': latitude, 'lng': longitude}, (created_at, report_id)) AS first_site
  FROM inc WHERE district IS NOT NULL AND district <> '' AND province IS NOT NULL AND province <> ''
  GROUP BY district, province
)
SELECT coalesce(h.district, c.district) AS district, coalesce(h.province, c.province) AS province,
  coalesce(h.area_name, c.area_name) AS area_name,
  CASE WHEN h.district IS NULL THEN c.first_site.lat::DECIMAL(10, 8) ELSE h.center_latitude END AS center_latitude,
  CASE WHEN h.district IS NULL THEN c.first_site.lng::DECIMAL(11, 8) ELSE h.center_longitude END AS center_longitude,
  CASE WHEN h.district IS NULL THEN NULL ELSE h.radius_km END AS radius_km,
  CASE WHEN c.n IS NULL THEN h.total_incidents ELSE coalesce(h.total_incidents, 0) + c.n END::BIGINT AS total_incidents,
  CASE WHEN c.n IS NULL THEN h.incidents_last_30_days ELSE c.n30 END::BIGINT AS incidents_last_30_days,
  CASE WHEN c.n IS NULL THEN h.incidents_last_90_days ELSE c.n90 END::BIGINT AS incidents_last_90_days,
  CASE WHEN c.n IS NULL THEN h.risk_level WHEN c.n30 >= 10 THEN 'critical' WHEN c.n30 >= 5 THEN 'high'
       WHEN c.n30 >= 2 THEN 'medium' ELSE 'low' END AS risk_level,
  CASE WHEN c.n IS NULL THEN h.total_estimated_loss_usd ELSE coalesce(h.total_estimated_loss_usd, 0.0e0) + c.loss END AS total_estimated_loss_usd,
  CASE WHEN c.n IS NULL THEN h.average_loss_per_incident
       ELSE (coalesce(h.total_estimated_loss_usd, 0.0e0) + c.loss) / (coalesce(h.total_incidents, 0) + c.n) END AS average_loss_per_incident,
  CASE WHEN c.n IS NULL THEN h.last_incident_date ELSE greatest(h.last_incident_date, c.last) END AS last_incident_date,
  CASE WHEN h.district IS NULL THEN TIMESTAMPTZ '2025-04-01 00:00:00+00' ELSE h.created_at END AS created_at,
  CASE WHEN c.n IS NULL THEN h.updated_at ELSE TIMESTAMPTZ '2025-04-01 00:00:00+00' END AS updated_at
FROM hotspots h FULL OUTER JOIN c ON h.district = c.district AND h.province = c.province AND h.area_name = c.area_name
