-- Full 24/168-reading consumption means and 24-reading sample standard deviation per meter.
SELECT meter_id, "timestamp",
  CASE WHEN count(energy_consumed_kwh) OVER w24 = 24 THEN avg(energy_consumed_kwh) OVER w24 END AS consumption_24h_avg,
  CASE WHEN count(energy_consumed_kwh) OVER w168 = 168 THEN avg(energy_consumed_kwh) OVER w168 END AS consumption_7d_avg,
  CASE WHEN count(energy_consumed_kwh) OVER w24 = 24 THEN stddev_samp(energy_consumed_kwh) OVER w24 END AS consumption_stability_24h
FROM meter_readings
WINDOW w24 AS (PARTITION BY meter_id ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
       w168 AS (PARTITION BY meter_id ORDER BY "timestamp" ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)
