-- Map points of recent behaviour alerts scoring at least 30 on located transformers.
WITH tr AS (
  SELECT transformer_id, "timestamp", i AS output_current_a, v AS output_voltage_v
  FROM (
    SELECT transformer_id, "timestamp",
           CASE WHEN isnan(output_current_a) THEN NULL ELSE output_current_a END AS i,
           CASE WHEN isnan(output_voltage_v) THEN NULL ELSE output_voltage_v END AS v,
           row_number() OVER (PARTITION BY transformer_id, "timestamp"
                              ORDER BY created_at DESC,
                                       CASE WHEN isnan(energy_supplied_kwh) THEN NULL ELSE energy_supplied_kwh END DESC NULLS LAST,
                                       i DESC NULLS LAST, v DESC NULLS LAST) AS rn
    FROM transformer_readings) WHERE rn = 1
), s1 AS (
  SELECT *,
    CASE WHEN count(output_current_a) OVER w24 = 24 THEN avg(output_current_a) OVER w24 END AS current_24h_avg,
    CASE WHEN count(output_current_a) OVER w168 = 168 THEN avg(output_current_a) OVER w168 END AS current_7d_avg,
    CASE WHEN count(output_voltage_v) OVER w24 = 24 THEN avg(output_voltage_v) OVER w24 END AS voltage_24h_avg,
    CASE WHEN count(output_voltage_v) OVER w168 = 168 THEN avg(output_voltage_v) OVER w168 END AS voltage_7d_avg,
    CASE WHEN count(output_current_a) OVER w24 = 24 THEN var_samp(output_current_a) OVER w24 END AS current_variance_24h,
    CASE WHEN count(output_voltage_v) OVER w24 = 24 THEN var_samp(output_voltage_v) OVER w24 END AS voltage_variance_24h,
    coalesce(output_current_a - lag(output_current_a) OVER wo, 0.0e0) AS current_rate_of_change,
    coalesce(output_voltage_v - lag(output_voltage_v) OVER wo, 0.0e0) AS voltage_rate_of_change
  FROM tr
  WINDOW wo AS (PARTITION BY transformer_id ORDER BY "timestamp"),
         w24 AS (PARTITION BY transformer_id ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
         w168 AS (PARTITION BY transformer_id ORDER BY "timestamp" ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)
), s2 AS (
  SELECT *,
    coalesce(CASE WHEN current_24h_avg <> 0 THEN (output_current_a - current_24h_avg) / current_24h_avg * 100.0e0 END, 0.0e0) AS current_deviation_pct,
    coalesce(CASE WHEN voltage_24h_avg <> 0 THEN (output_voltage_v - voltage_24h_avg) / voltage_24h_avg * 100.0e0 END, 0.0e0) AS voltage_deviation_pct,
    coalesce(CASE WHEN current_variance_24h <> 0 THEN (output_current_a - current_7d_avg) / sqrt(current_variance_24h) END, 0.0e0) AS current_zscore,
    coalesce(CASE WHEN voltage_variance_24h <> 0 THEN (output_voltage_v - voltage_7d_avg) / sqrt(voltage_variance_24h) END, 0.0e0) AS voltage_zscore
  FROM s1
), s3 AS (
  SELECT *,
    CASE WHEN count(current_deviation_pct) OVER w24 = 24 THEN stddev_samp(current_deviation_pct) OVER w24 END AS load_pattern_stability
  FROM s2
  WINDOW w24 AS (PARTITION BY transformer_id ORDER BY "timestamp" ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
), opm AS (
  SELECT transformer_id, avg(CASE WHEN hour("timestamp" AT TIME ZONE 'UTC') NOT BETWEEN 0 AND 6 THEN output_current_a END) AS m
  FROM tr GROUP BY transformer_id
), allrows AS (
  SELECT s3.*,
    hour(s3."timestamp" AT TIME ZONE 'UTC')::INTEGER AS hour,
    (isodow(s3."timestamp" AT TIME ZONE 'UTC') - 1)::INTEGER AS weekday,
    (CASE WHEN hour(s3."timestamp" AT TIME ZONE 'UTC') BETWEEN 18 AND 22 THEN 1 ELSE 0 END)::INTEGER AS is_peak_hour,
    (CASE WHEN hour(s3."timestamp" AT TIME ZONE 'UTC') BETWEEN 0 AND 6 THEN 1 ELSE 0 END)::INTEGER AS is_off_peak,
    t.capacity_kva,
    CASE WHEN t.capacity_kva <> 0 THEN output_current_a * output_voltage_v * sqrt(3.0e0) / (t.capacity_kva * 1000.0e0) * 100.0e0 END / 100.0e0 AS current_per_unit,
    CASE WHEN t.capacity_kva <> 0 THEN output_current_a * output_voltage_v * sqrt(3.0e0) / (t.capacity_kva * 1000.0e0) * 100.0e0 END AS load_percentage,
    CASE WHEN opm.m <> 0 THEN output_current_a / opm.m END AS off_peak_current_ratio,
    abs(current_zscore) * 0.4e0 + abs(voltage_zscore) * 0.3e0 + abs(current_rate_of_change) * 0.2e0
      + coalesce(load_pattern_stability, 0.0e0) * 0.1e0 AS behavioral_change_score,
    sqrt(current_deviation_pct * current_deviation_pct + voltage_deviation_pct * voltage_deviation_pct) AS behavioral_change_magnitude
  FROM s3 LEFT JOIN opm ON s3.transformer_id = opm.transformer_id
          LEFT JOIN transformers t ON s3.transformer_id = t.transformer_id
), features AS (
  SELECT transformer_id, "timestamp", output_current_a, output_voltage_v, hour, weekday, is_peak_hour, is_off_peak,
    current_24h_avg, current_7d_avg, voltage_24h_avg, voltage_7d_avg, current_variance_24h, voltage_variance_24h,
    current_rate_of_change, voltage_rate_of_change, current_deviation_pct, voltage_deviation_pct, capacity_kva,
    current_per_unit, load_percentage, load_pattern_stability, off_peak_current_ratio, current_zscore, voltage_zscore,
    behavioral_change_score, behavioral_change_magnitude
  FROM allrows WHERE current_24h_avg IS NOT NULL AND voltage_24h_avg IS NOT NULL
), verdicts AS (
  SELECT *,
    CASE WHEN abs(current_zscore) > 2.5e0 AND abs(current_rate_of_change) > 10 THEN 'load_spike'
         WHEN is_off_peak = 1 AND abs(current_zscore) > 1.5e0 AND off_peak_current_ratio > 0.3e0 THEN 'off_peak_load'
         WHEN load_pattern_stability > 50 OR (abs(current_zscore) > 1.5e0 AND abs(voltage_zscore) > 1.5e0) THEN 'instability'
         WHEN abs(voltage_zscore) > 2 THEN 'voltage_anomaly'
         WHEN abs(current_zscore) > 2 THEN 'current_anomaly'
         ELSE 'normal' END AS anomaly_type,
    least(least(behavioral_change_score * 10.0e0, 80.0e0)
          + CASE WHEN abs(current_zscore) > 3 THEN 10.0e0 WHEN abs(voltage_zscore) > 3 THEN 10.0e0
                 WHEN abs(current_rate_of_change) > 20 THEN 5.0e0 WHEN abs(voltage_rate_of_change) > 10 THEN 5.0e0
                 ELSE 0.0e0 END
          + CASE WHEN load_pattern_stability > 100 THEN 10.0e0 ELSE 0.0e0 END, 100.0e0) AS anomaly_score,
    least(((output_current_a IS NOT NULL)::DOUBLE + (output_voltage_v IS NOT NULL)::DOUBLE) / 2 * 0.3e0
          + least((abs(current_deviation_pct) + abs(voltage_deviation_pct)) / 50.0e0, 1.0e0) * 0.4e0
          + ((current_24h_avg IS NOT NULL)::DOUBLE + (current_7d_avg IS NOT NULL)::DOUBLE) / 2 * 0.3e0, 1.0e0) AS confidence_level
  FROM features
)
SELECT v.transformer_id, v."timestamp" AS date, 'alert' AS type, t.latitude, t.longitude,
  'Behavioral Alert: ' || anomaly_type AS title,
  printf('%s detected with score %.1f', anomaly_type, round(anomaly_score::VARCHAR::DECIMAL(38, 18), 1)) AS description,
  CASE WHEN anomaly_score >= 80 THEN 'critical' WHEN anomaly_score >= 60 THEN 'high' ELSE 'medium' END AS severity,
  anomaly_score, confidence_level,
  {'anomaly_type': anomaly_type, 'anomaly_score': anomaly_score, 'confidence_level': confidence_level, 'location': coalesce(nullif(concat_ws(', ', nullif(t.address, ''), nullif(t.district, ''), nullif(t.province, '')), ''), 'Location not specified'), 'behavioral_change_magnitude': behavioral_change_magnitude} AS popup
FROM verdicts v JOIN transformers t ON v.transformer_id = t.transformer_id
WHERE v."timestamp" >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 30 DAY AND anomaly_score >= 30 AND t.latitude IS NOT NULL AND t.longitude IS NOT NULL
