-- Mean-filled meter model features centred and scaled by population standard deviation.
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
, m AS (SELECT avg(energy_consumed_kwh::DOUBLE) AS m_energy_consumed_kwh, avg(hour::DOUBLE) AS m_hour, avg(weekday::DOUBLE) AS m_weekday, avg(is_peak_hour::DOUBLE) AS m_is_peak_hour, avg(is_weekend::DOUBLE) AS m_is_weekend, avg(consumption_24h_avg::DOUBLE) AS m_consumption_24h_avg, avg(consumption_7d_avg::DOUBLE) AS m_consumption_7d_avg, avg(consumption_change_1h::DOUBLE) AS m_consumption_change_1h, avg(consumption_change_24h::DOUBLE) AS m_consumption_change_24h, avg(consumption_stability_24h::DOUBLE) AS m_consumption_stability_24h, avg(unusual_hour_consumption::DOUBLE) AS m_unusual_hour_consumption, avg(weekend_weekday_ratio::DOUBLE) AS m_weekend_weekday_ratio FROM features),
filled AS (SELECT f.meter_id, f."timestamp", coalesce(f.energy_consumed_kwh::DOUBLE, m.m_energy_consumed_kwh) AS energy_consumed_kwh, coalesce(f.hour::DOUBLE, m.m_hour) AS hour, coalesce(f.weekday::DOUBLE, m.m_weekday) AS weekday, coalesce(f.is_peak_hour::DOUBLE, m.m_is_peak_hour) AS is_peak_hour, coalesce(f.is_weekend::DOUBLE, m.m_is_weekend) AS is_weekend, coalesce(f.consumption_24h_avg::DOUBLE, m.m_consumption_24h_avg) AS consumption_24h_avg, coalesce(f.consumption_7d_avg::DOUBLE, m.m_consumption_7d_avg) AS consumption_7d_avg, coalesce(f.consumption_change_1h::DOUBLE, m.m_consumption_change_1h) AS consumption_change_1h, coalesce(f.consumption_change_24h::DOUBLE, m.m_consumption_change_24h) AS consumption_change_24h, coalesce(f.consumption_stability_24h::DOUBLE, m.m_consumption_stability_24h) AS consumption_stability_24h, coalesce(f.unusual_hour_consumption::DOUBLE, m.m_unusual_hour_consumption) AS unusual_hour_consumption, coalesce(f.weekend_weekday_ratio::DOUBLE, m.m_weekend_weekday_ratio) AS weekend_weekday_ratio FROM features f, m),
s AS (SELECT avg(energy_consumed_kwh) AS m_energy_consumed_kwh, stddev_pop(energy_consumed_kwh) AS s_energy_consumed_kwh, avg(hour) AS m_hour, stddev_pop(hour) AS s_hour, avg(weekday) AS m_weekday, stddev_pop(weekday) AS s_weekday, avg(is_peak_hour) AS m_is_peak_hour, stddev_pop(is_peak_hour) AS s_is_peak_hour, avg(is_weekend) AS m_is_weekend, stddev_pop(is_weekend) AS s_is_weekend, avg(consumption_24h_avg) AS m_consumption_24h_avg, stddev_pop(consumption_24h_avg) AS s_consumption_24h_avg, avg(consumption_7d_avg) AS m_consumption_7d_avg, stddev_pop(consumption_7d_avg) AS s_consumption_7d_avg, avg(consumption_change_1h) AS m_consumption_change_1h, stddev_pop(consumption_change_1h) AS s_consumption_change_1h, avg(consumption_change_24h) AS m_consumption_change_24h, stddev_pop(consumption_change_24h) AS s_consumption_change_24h, avg(consumption_stability_24h) AS m_consumption_stability_24h, stddev_pop(consumption_stability_24h) AS s_consumption_stability_24h, avg(unusual_hour_consumption) AS m_unusual_hour_consumption, stddev_pop(unusual_hour_consumption) AS s_unusual_hour_consumption, avg(weekend_weekday_ratio) AS m_weekend_weekday_ratio, stddev_pop(weekend_weekday_ratio) AS s_weekend_weekday_ratio FROM filled)
SELECT filled.meter_id, filled."timestamp", (energy_consumed_kwh - s.m_energy_consumed_kwh) / CASE WHEN s.s_energy_consumed_kwh IS NULL OR s.s_energy_consumed_kwh = 0 THEN 1.0e0 ELSE s.s_energy_consumed_kwh END AS energy_consumed_kwh, (hour - s.m_hour) / CASE WHEN s.s_hour IS NULL OR s.s_hour = 0 THEN 1.0e0 ELSE s.s_hour END AS hour, (weekday - s.m_weekday) / CASE WHEN s.s_weekday IS NULL OR s.s_weekday = 0 THEN 1.0e0 ELSE s.s_weekday END AS weekday, (is_peak_hour - s.m_is_peak_hour) / CASE WHEN s.s_is_peak_hour IS NULL OR s.s_is_peak_hour = 0 THEN 1.0e0 ELSE s.s_is_peak_hour END AS is_peak_hour, (is_weekend - s.m_is_weekend) / CASE WHEN s.s_is_weekend IS NULL OR s.s_is_weekend = 0 THEN 1.0e0 ELSE s.s_is_weekend END AS is_weekend, (consumption_24h_avg - s.m_consumption_24h_avg) / CASE WHEN s.s_consumption_24h_avg IS NULL OR s.s_consumption_24h_avg = 0 THEN 1.0e0 ELSE s.s_consumption_24h_avg END AS consumption_24h_avg, (consumption_7d_avg - s.m_consumption_7d_avg) / CASE WHEN s.s_consumption_7d_avg IS NULL OR s.s_consumption_7d_avg = 0 THEN 1.0e0 ELSE s.s_consumption_7d_avg END AS consumption_7d_avg, (consumption_change_1h - s.m_consumption_change_1h) / CASE WHEN s.s_consumption_change_1h IS NULL OR s.s_consumption_change_1h = 0 THEN 1.0e0 ELSE s.s_consumption_change_1h END AS consumption_change_1h, (consumption_change_24h - s.m_consumption_change_24h) / CASE WHEN s.s_consumption_change_24h IS NULL OR s.s_consumption_change_24h = 0 THEN 1.0e0 ELSE s.s_consumption_change_24h END AS consumption_change_24h, (consumption_stability_24h - s.m_consumption_stability_24h) / CASE WHEN s.s_consumption_stability_24h IS NULL OR s.s_consumption_stability_24h = 0 THEN 1.0e0 ELSE s.s_consumption_stability_24h END AS consumption_stability_24h, (unusual_hour_consumption - s.m_unusual_hour_consumption) / CASE WHEN s.s_unusual_hour_consumption IS NULL OR s.s_unusual_hour_consumption = 0 THEN 1.0e0 ELSE s.s_unusual_hour_consumption END AS unusual_hour_consumption, (weekend_weekday_ratio - s.m_weekend_weekday_ratio) / CASE WHEN s.s_weekend_weekday_ratio IS NULL OR s.s_weekend_weekday_ratio = 0 THEN 1.0e0 ELSE s.s_weekend_weekday_ratio END AS weekend_weekday_ratio FROM filled, s
