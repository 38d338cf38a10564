-- Energy loss in the seven days before and after each incident.
SELECT i.report_id, i.transformer_id, i.incident_date, i.theft_type, i.detection_method,
       count(*) FILTER (b."timestamp" < incident_date) AS hours_before, count(*) FILTER (b."timestamp" >= incident_date) AS hours_after,
       CASE WHEN sum(energy_supplied_kwh) FILTER (b."timestamp" < incident_date) > 0
            THEN sum(loss_kwh) FILTER (b."timestamp" < incident_date) / sum(energy_supplied_kwh) FILTER (b."timestamp" < incident_date) END AS loss_ratio_before,
       CASE WHEN sum(energy_supplied_kwh) FILTER (b."timestamp" >= incident_date) > 0
            THEN sum(loss_kwh) FILTER (b."timestamp" >= incident_date) / sum(energy_supplied_kwh) FILTER (b."timestamp" >= incident_date) END AS loss_ratio_after
FROM {{report_incidents}} i LEFT JOIN {{energy_balance}} b
  ON i.transformer_id = b.transformer_id AND b.loss_kwh IS NOT NULL
  AND b."timestamp" >= i.incident_date - INTERVAL 7 DAY AND b."timestamp" < i.incident_date + INTERVAL 7 DAY
GROUP BY ALL
