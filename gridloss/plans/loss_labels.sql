-- Balanced transformer hours labelled 1 when telemetry's own loss ratio is above 15%.
WITH tr AS (
  SELECT transformer_id, "timestamp", reported_loss_ratio
  FROM (
    SELECT transformer_id, "timestamp",
           CASE WHEN isnan(loss_ratio) THEN NULL ELSE loss_ratio END AS reported_loss_ratio,
           row_number() OVER (PARTITION BY transformer_id, "timestamp"
                              ORDER BY created_at DESC,
                                       CASE WHEN isnan(energy_supplied_kwh) THEN NULL ELSE energy_supplied_kwh END DESC NULLS LAST) AS rn
    FROM transformer_readings) WHERE rn = 1
), roll AS (
  SELECT DISTINCT m.transformer_id, r."timestamp"
  FROM meter_readings r JOIN meters m ON r.meter_id = m.meter_id
  WHERE m.transformer_id IS NOT NULL
)
SELECT tr.transformer_id, tr."timestamp", tr.reported_loss_ratio AS loss_ratio,
       (CASE WHEN tr.reported_loss_ratio > 0.15e0 THEN 1 ELSE 0 END)::INTEGER AS loss_label
FROM tr JOIN roll ON tr.transformer_id = roll.transformer_id AND tr."timestamp" = roll."timestamp"
