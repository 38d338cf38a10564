-- Map points of incidents and behaviour alerts of the last 30 days, newest first.
WITH points AS (
  SELECT type, report_id, transformer_id, latitude, longitude, date, title, description, severity, popup.theft_type AS theft_type
  FROM {{incident_map_points}}
  UNION ALL
  SELECT type, NULL, transformer_id, latitude, longitude, date, title, description, severity, NULL
  FROM {{alert_map_points}}
)
SELECT row_number() OVER (ORDER BY date DESC, type DESC, report_id, transformer_id)::INT AS position, * FROM points
