-- Neighbouring theft hours of a transformer joined into episodes.
WITH hours AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY transformer_id ORDER BY "timestamp") AS before
  FROM {{score_transformer_losses}} WHERE theft_detected
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR "timestamp" - before > INTERVAL 1 HOUR THEN 1 ELSE 0 END)
              OVER (PARTITION BY transformer_id ORDER BY "timestamp") AS episode
  FROM hours
)
SELECT transformer_id, episode::INT AS episode, min("timestamp") AS started_at, max("timestamp") AS ended_at,
       count(*) AS theft_hours, sum(loss_kwh) AS lost_kwh, sum(loss_kwh) / sum(energy_supplied_kwh) AS loss_ratio
FROM numbered GROUP BY transformer_id, episode
