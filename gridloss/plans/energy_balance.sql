-- Collapsed telemetry joined to the meter rollup on exact transformer and time, with loss metrics.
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
         coalesce(sum(CASE WHEN isnan(r.energy_consumed_kwh) THEN NULL ELSE r.energy_consumed_kwh END), 0.0)::DOUBLE AS energy_consumed_kwh,
         coalesce(sum(CASE WHEN isnan(r.energy_purchased_kwh) THEN NULL ELSE r.energy_purchased_kwh END), 0.0)::DOUBLE AS energy_purchased_kwh
  FROM meter_readings r JOIN meters m ON r.meter_id = m.meter_id
  WHERE m.transformer_id IS NOT NULL
  GROUP BY m.transformer_id, r."timestamp"
), j AS (
  SELECT tr.transformer_id, tr."timestamp", tr.energy_supplied_kwh, roll.energy_consumed_kwh,
         roll.energy_purchased_kwh, tr.reported_loss_ratio,
         tr.energy_supplied_kwh - roll.energy_consumed_kwh AS loss_kwh,
         CASE WHEN tr.energy_supplied_kwh > 0
              THEN (tr.energy_supplied_kwh - roll.energy_consumed_kwh) / tr.energy_supplied_kwh
              ELSE 0.0e0 END AS loss_ratio
  FROM tr JOIN roll ON tr.transformer_id = roll.transformer_id AND tr."timestamp" = roll."timestamp"
)
SELECT *, greatest(0.0e0, loss_ratio - 0.08e0) AS excess_loss_ratio FROM j
