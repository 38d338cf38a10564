-- Balanced class weights of the weak meter labels.
WITH b AS (
  SELECT meter_id, "timestamp", energy_consumed_kwh, expected_consumption_kwh, voltage_v, current_a, power_factor,
    "timestamp" AT TIME ZONE 'UTC' AS t,
    abs(expected_consumption_kwh - energy_consumed_kwh) AS consumption_deviation_abs,
    coalesce(CASE WHEN expected_consumption_kwh <> 0
                  THEN abs(expected_consumption_kwh - energy_consumed_kwh) / expected_consumption_kwh * 100.0e0 END,
             0.0e0) AS consumption_deviation_pct
  FROM meter_readings
), w AS (
  SELECT *,
    CASE WHEN count(energy_consumed_kwh) OVER w24 = 24 THEN avg(energy_consumed_kwh) OVER w24 END AS consumption_24h_avg,
    CASE WHEN count(energy_consumed_kwh) OVER w168 = 168 THEN avg(energy_consumed_kwh) OVER w168 END AS consumption_7d_avg,
    CASE WHEN count(energy_consumed_kwh) OVER w24 = 24 THEN stddev_samp(energy_consumed_kwh) OVER w24 END AS consumption_stability_24h,
    CASE WHEN count(consumption_deviation_pct) OVER w24 = 24 THEN avg(consumption_deviation_pct) OVER w24 END AS deviation_24h_avg,
    lag(energy_consumed_kwh, 1) OVER wo AS p1, lag(energy_consumed_kwh, 24) OVER wo AS p24
  FROM b
  WINDOW wo AS (PARTITION BY meter_id ORDER BY "timestamp"),
         w24 AS (PARTITION BY meter_id ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
         w168 AS (PARTITION BY meter_id ORDER BY "timestamp" ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)
), ratio AS (
  SELECT meter_id,
    CASE WHEN we IS NOT NULL AND wd IS NOT NULL AND wd <> 0 THEN we / wd ELSE 1.0e0 END AS weekend_weekday_ratio
  FROM (SELECT meter_id,
          avg(CASE WHEN isodow("timestamp" AT TIME ZONE 'UTC') IN (6, 7) THEN energy_consumed_kwh END) AS we,
          avg(CASE WHEN isodow("timestamp" AT TIME ZONE 'UTC') NOT IN (6, 7) THEN energy_consumed_kwh END) AS wd
        FROM meter_readings GROUP BY meter_id)
), features AS (
  SELECT w.meter_id, "timestamp", energy_consumed_kwh, expected_consumption_kwh, voltage_v, current_a, power_factor,
    hour(t)::INTEGER AS hour, (isodow(t) - 1)::INTEGER AS weekday,
    (CASE WHEN isodow(t) IN (6, 7) THEN 1 ELSE 0 END)::INTEGER AS is_weekend,
    (CASE WHEN hour(t) BETWEEN 18 AND 22 THEN 1 ELSE 0 END)::INTEGER AS is_peak_hour,
    (CASE WHEN hour(t) BETWEEN 0 AND 6 THEN 1 ELSE 0 END)::INTEGER AS is_off_peak,
    consumption_24h_avg, consumption_7d_avg, consumption_stability_24h,
    consumption_deviation_abs, consumption_deviation_pct, deviation_24h_avg,
    voltage_v * current_a AS apparent_power_va,
    (CASE WHEN voltage_v < 200 OR voltage_v > 250 THEN 1 ELSE 0 END)::INTEGER AS voltage_anomaly,
    (CASE WHEN current_a < 0.1e0 OR current_a > 100 THEN 1 ELSE 0 END)::INTEGER AS current_anomaly,
    (CASE WHEN power_factor < 0.7e0 OR power_factor > 1.0e0 THEN 1 ELSE 0 END)::INTEGER AS pf_anomaly,
    CASE WHEN p1 IS NULL THEN 0.0e0 WHEN p1 = 0 THEN (CASE WHEN energy_consumed_kwh = 0 THEN 0.0e0 END)
         ELSE energy_consumed_kwh / p1 - 1.0e0 END AS consumption_change_1h,
    CASE WHEN p24 IS NULL THEN 0.0e0 WHEN p24 = 0 THEN (CASE WHEN energy_consumed_kwh = 0 THEN 0.0e0 END)
         ELSE energy_consumed_kwh / p24 - 1.0e0 END AS consumption_change_24h,
    (CASE WHEN energy_consumed_kwh <= 0.01e0 THEN 1 ELSE 0 END)::INTEGER AS is_zero_consumption,
    (CASE WHEN energy_consumed_kwh > 0 AND hour(t) BETWEEN 0 AND 6 THEN 1 ELSE 0 END)::INTEGER AS unusual_hour_consumption,
    ratio.weekend_weekday_ratio,
    (voltage_v IS NOT NULL)::INTEGER AS has_voltage_data,
    (current_a IS NOT NULL)::INTEGER AS has_current_data,
    (power_factor IS NOT NULL)::INTEGER AS has_pf_data
  FROM w LEFT JOIN ratio ON w.meter_id = ratio.meter_id
  WHERE consumption_24h_avg IS NOT NULL
)
, agg AS (
  SELECT meter_id,
    count_if(energy_consumed_kwh <= 0.01e0) AS zero_n,
    max(CASE WHEN energy_consumed_kwh <= 0.01e0 THEN "timestamp" END) AS zero_last,
    count_if(consumption_deviation_pct > 50) AS dev_n,
    max(CASE WHEN consumption_deviation_pct > 50 THEN "timestamp" END) AS dev_last,
    max(consumption_deviation_pct) AS dev_max,
    count_if(voltage_anomaly = 1) AS volt_n,
    max(CASE WHEN voltage_anomaly = 1 THEN "timestamp" END) AS volt_last,
    count_if(consumption_change_24h < -0.8e0) AS drop_n,
    max(CASE WHEN consumption_change_24h < -0.8e0 THEN "timestamp" END) AS drop_last,
    min(consumption_change_24h) AS drop_min
  FROM features GROUP BY meter_id
), scores AS (
  SELECT meter_id,
    least((CASE WHEN zero_n >= 6 THEN (CASE WHEN zero_n >= 12 THEN 0.4e0 ELSE 0.2e0 END) ELSE 0.0e0 END)
        + (CASE WHEN dev_n >= 1 THEN (CASE WHEN dev_max > 80 THEN 0.3e0 ELSE 0.15e0 END) ELSE 0.0e0 END)
        + (CASE WHEN volt_n >= 1 THEN 0.1e0 ELSE 0.0e0 END)
        + (CASE WHEN drop_n >= 1 THEN 0.35e0 ELSE 0.0e0 END), 1.0e0) AS theft_score,
    ((zero_n >= 6)::INTEGER + (dev_n >= 1)::INTEGER + (volt_n >= 1)::INTEGER + (drop_n >= 1)::INTEGER)::INTEGER AS finding_count
  FROM agg
)
, labels AS (SELECT (CASE WHEN s.theft_score > 0.5e0 THEN 1 ELSE 0 END)::INTEGER AS label FROM features f JOIN scores s ON f.meter_id = s.meter_id)
SELECT label, count(*)::BIGINT AS row_count,
  ((SELECT count(*) FROM labels)::DOUBLE / ((SELECT count(DISTINCT label) FROM labels) * count(*)))::DOUBLE AS weight
FROM labels GROUP BY label
