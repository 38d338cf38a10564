-- Meters that recorded less than expected in each theft hour, with their share of the loss.
WITH hours AS (
  SELECT * FROM {{score_transformer_losses}} WHERE theft_detected
), short AS (
  SELECT m.transformer_id, r."timestamp", r.meter_id,
         r.expected_consumption_kwh - r.energy_consumed_kwh AS shortfall_kwh
  FROM meter_readings r JOIN meters m ON r.meter_id = m.meter_id
  WHERE r.expected_consumption_kwh - r.energy_consumed_kwh > 0
    AND NOT isnan(r.expected_consumption_kwh - r.energy_consumed_kwh)
)
SELECT h.transformer_id, h."timestamp",
       row_number() OVER (PARTITION BY h.transformer_id, h."timestamp" ORDER BY shortfall_kwh DESC, meter_id)::INT AS rank,
       meter_id, loss_kwh, coalesce(shortfall_kwh, 0) AS shortfall_kwh,
       coalesce(shortfall_kwh, 0) / loss_kwh AS loss_share,
       coalesce(sum(shortfall_kwh) OVER (PARTITION BY h.transformer_id, h."timestamp"), 0) AS hour_shortfall_kwh
FROM hours h LEFT JOIN short s ON h.transformer_id = s.transformer_id AND h."timestamp" = s."timestamp"
