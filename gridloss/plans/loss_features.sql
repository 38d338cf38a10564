-- Loss model feature rows: calendar fields and full 24/168-row rolling means per transformer.
WITH tr AS (
  SELECT transformer_id, "timestamp", supplied AS energy_supplied_kwh, reported_loss_ratio
  FROM (
    SELECT transformer_id, "timestamp",
           CASE WHEN isnan(energy_supplied_kwh) THEN NULL ELSE energy_supplied_kwh END AS supplied,
           CASE WHEN isnan(loss_ratio) THEN NULL ELSE loss_ratio END AS reported_loss_ratio,
           row_number() OVER (PARTITION BY transformer_id, "timestamp"
                              ORDER BY created_at DESC,
                                       CASE WHEN isnan(energy_supplied_kwh) THEN NULL ELSE energy_supplied_kwh END DESC NULLS LAST) AS rn
    FROM transformer_readings) WHERE rn = 1
), roll AS (
  SELECT m.transformer_id, r."timestamp",
         coalesce(sum(CASE WHEN isnan(r.energy_consumed_kwh) THEN NULL ELSE r.energy_consumed_kwh END), 0.0)::DOUBLE AS energy_consumed_kwh
  FROM meter_readings r JOIN meters m ON r.meter_id = m.meter_id
  WHERE m.transformer_id IS NOT NULL
  GROUP BY m.transformer_id, r."timestamp"
), j AS (
  SELECT tr.transformer_id, tr."timestamp", tr.energy_supplied_kwh, roll.energy_consumed_kwh,
         tr.reported_loss_ratio AS loss_ratio
  FROM tr JOIN roll ON tr.transformer_id = roll.transformer_id AND tr."timestamp" = roll."timestamp"
), f AS (
  SELECT *,
    hour("timestamp" AT TIME ZONE 'UTC')::INTEGER AS hour,
    (isodow("timestamp" AT TIME ZONE 'UTC') - 1)::INTEGER AS weekday,
    (CASE WHEN hour("timestamp" AT TIME ZONE 'UTC') BETWEEN 18 AND 22 THEN 1 ELSE 0 END)::INTEGER AS is_peak_hour,
    CASE WHEN count(loss_ratio) OVER w24 = 24 THEN avg(loss_ratio) OVER w24 END AS loss_ratio_24h_avg,
    CASE WHEN count(loss_ratio) OVER w168 = 168 THEN avg(loss_ratio) OVER w168 END AS loss_ratio_7d_avg,
    CASE WHEN count(energy_supplied_kwh) OVER w24 = 24 THEN avg(energy_supplied_kwh) OVER w24 END AS supply_24h_avg,
    (CASE WHEN loss_ratio > 0.15e0 THEN 1 ELSE 0 END)::INTEGER AS loss_label
  FROM j
  WINDOW w24 AS (PARTITION BY transformer_id ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
         w168 AS (PARTITION BY transformer_id ORDER BY "timestamp" ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)
)
SELECT * FROM f
WHERE loss_ratio_24h_avg IS NOT NULL AND loss_ratio_7d_avg IS NOT NULL AND supply_24h_avg IS NOT NULL
