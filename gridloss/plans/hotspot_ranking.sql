-- All stored hotspots ranked by their 30-day count.
SELECT row_number() OVER (ORDER BY incidents_last_30_days DESC, district, province, area_name)::INTEGER AS rank,
  district, province, area_name, center_latitude, center_longitude, total_incidents, incidents_last_30_days,
  risk_level, total_estimated_loss_usd, last_incident_date
FROM hotspots
