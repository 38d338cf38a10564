-- Every transformer with the evidence of theft there, most lost energy first.
WITH losses AS (
  SELECT transformer_id, count(*) AS theft_hours, sum(loss_kwh) AS lost_kwh
  FROM {{score_transformer_losses}} WHERE theft_detected GROUP BY transformer_id
), behaviour AS (
  SELECT transformer_id, count(*) AS anomalous_hours FROM {{detect_behavior_anomalies}} WHERE anomaly_type <> 'normal' GROUP BY transformer_id
), suspects AS (
  SELECT transformer_id, count(*) AS suspected_meters FROM meters
  WHERE meter_id IN (SELECT meter_id FROM {{meter_weak_labels}} WHERE label = 1) GROUP BY transformer_id
), incidents AS (
  SELECT transformer_id, count(*) AS incident_count FROM {{report_incidents}} GROUP BY transformer_id
)
SELECT row_number() OVER (ORDER BY coalesce(lost_kwh, 0) DESC, t.transformer_id)::INT AS rank, t.transformer_id, l.full_location,
       t.latitude, t.longitude, coalesce(theft_hours, 0) AS theft_hours, coalesce(lost_kwh, 0) AS lost_kwh,
       coalesce(anomalous_hours, 0) AS anomalous_hours, coalesce(suspected_meters, 0) AS suspected_meters,
       coalesce(incident_count, 0) AS incident_count
FROM transformers t JOIN {{location_labels}} l ON t.transformer_id = l.transformer_id
LEFT JOIN losses ON t.transformer_id = losses.transformer_id LEFT JOIN behaviour ON t.transformer_id = behaviour.transformer_id
LEFT JOIN suspects ON t.transformer_id = suspects.transformer_id LEFT JOIN incidents ON t.transformer_id = incidents.transformer_id
