-- Each stored hotspot's risk level recomputed from its 30-day count.
SELECT district, province, area_name, incidents_last_30_days, risk_level AS stored_risk_level,
  CASE WHEN incidents_last_30_days >= 10 THEN 'critical' WHEN incidents_last_30_days >= 5 THEN 'high'
       WHEN incidents_last_30_days >= 2 THEN 'medium' ELSE 'low' END AS risk_level
FROM hotspots
