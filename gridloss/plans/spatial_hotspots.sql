-- Dense groups of the last 30 days' incidents: at least 10 within 5 km, joined through chains.
WITH RECURSIVE sites AS (
  SELECT transformer_id, latitude::DOUBLE AS lat, longitude::DOUBLE AS lng, count(*) AS n,
         sum(CASE WHEN isnan(estimated_loss_usd) THEN 0 ELSE coalesce(estimated_loss_usd, 0) END) AS loss
  FROM {{report_incidents}}
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND incident_date >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 30 DAY
  GROUP BY ALL
), near AS (
  SELECT a.transformer_id AS a, b.transformer_id AS b, b.n
  FROM sites a, sites b
  WHERE 2 * 6371 * asin(sqrt(sin(radians(a.lat - b.lat) / 2) ** 2
                             + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ** 2)) <= 5
), dense AS (SELECT a FROM near GROUP BY a HAVING sum(n) >= 10),
chained(a, b) AS (
  SELECT a, a FROM dense
  UNION
  SELECT c.a, near.b FROM chained c JOIN near ON c.b = near.a JOIN dense ON near.b = dense.a
), members AS (
  SELECT b AS hotspot_id, s.* FROM (SELECT a, min(b) AS b FROM chained GROUP BY a) JOIN sites s ON s.transformer_id = a
), centers AS (
  SELECT hotspot_id, count(*) AS transformer_count, sum(n)::BIGINT AS incident_count, sum(loss) AS loss,
         sum(lat * n) / sum(n) AS lat, sum(lng * n) / sum(n) AS lng
  FROM members GROUP BY hotspot_id
)
SELECT c.hotspot_id, transformer_count, incident_count, c.loss AS total_estimated_loss_usd, c.lat AS center_latitude, c.lng AS center_longitude,
       round(max(2 * 6371 * asin(sqrt(sin(radians(m.lat - c.lat) / 2) ** 2
                                      + cos(radians(m.lat)) * cos(radians(c.lat)) * sin(radians(m.lng - c.lng) / 2) ** 2))), 3) AS radius_km
FROM centers c JOIN members m ON c.hotspot_id = m.hotspot_id
GROUP BY ALL
