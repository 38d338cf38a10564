-- Consumption and purchases of known meters summed per transformer and exact reading time.
SELECT m.transformer_id, r."timestamp",
       coalesce(sum(CASE WHEN isnan(r.energy_consumed_kwh) THEN NULL ELSE r.energy_consumed_kwh END), 0.0)::DOUBLE AS energy_consumed_kwh,
       coalesce(sum(CASE WHEN isnan(r.energy_purchased_kwh) THEN NULL ELSE r.energy_purchased_kwh END), 0.0)::DOUBLE AS energy_purchased_kwh,
       count(*)::BIGINT AS reading_count
FROM meter_readings r JOIN meters m ON r.meter_id = m.meter_id
WHERE m.transformer_id IS NOT NULL
GROUP BY m.transformer_id, r."timestamp"
