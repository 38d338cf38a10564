-- Incidents of the last 90 days per district, by month, by theft type and by detection method.
WITH inc AS (
  SELECT *, CASE WHEN isnan(estimated_loss_usd) THEN NULL ELSE estimated_loss_usd END AS loss,
         date_trunc('month', incident_date) AS m
  FROM {{report_incidents}} WHERE incident_date >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 90 DAY
)
SELECT 'month' AS breakdown, district, province, m AS month, NULL::VARCHAR AS theft_type, NULL::VARCHAR AS detection_method,
       count(*) AS incident_count, sum(loss) AS total_loss, avg(confidence_score) AS avg_confidence
FROM inc GROUP BY district, province, m
UNION ALL
SELECT 'theft_type', district, province, NULL, theft_type, NULL, count(*), sum(loss), avg(confidence_score)
FROM inc GROUP BY district, province, theft_type
UNION ALL
SELECT 'detection_method', district, province, NULL, NULL, detection_method, count(*), sum(loss), avg(confidence_score)
FROM inc GROUP BY district, province, detection_method
