-- Stored meter readings plus the accepted posted readings.
WITH p AS (
  SELECT post_id, received_at,
    CASE WHEN json_valid(body) THEN (CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END) END AS j
  FROM reading_posts
), f AS (
  SELECT post_id, received_at, j IS NULL AS bad_json,
    j->>'$.meter_id' AS meter_id, j->>'$.energy_consumed_kwh' AS e, j->>'$.timestamp' AS ts,
    j->>'$.expected_consumption_kwh' AS x, j->>'$.voltage_v' AS v, j->>'$.current_a' AS i,
    j->>'$.power_factor' AS pf, j->>'$.reading_source' AS src
  FROM p
), g AS (
  SELECT *,
    regexp_full_match(trim(e), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS e_ok,
    CASE WHEN regexp_full_match(trim(ts), '([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(
           regexp_extract(trim(ts), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || 'T' ||
           regexp_extract(trim(ts), '[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})', 1) || '.' ||
           rpad(substring(regexp_extract(trim(ts), ':[0-9]{2}(\.[0-9]+)', 1), 2, 6), 6, '0') ||
           CASE WHEN regexp_extract(trim(ts), '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) IN ('', 'Z') THEN '+00:00'
                ELSE regexp_extract(trim(ts), '([+-][0-9]{2}:[0-9]{2})$', 1) END
           AS TIMESTAMPTZ) END AS t,
    x IS NULL OR trim(x) = '' AS x_empty, v IS NULL OR trim(v) = '' AS v_empty,
    i IS NULL OR trim(i) = '' AS i_empty, pf IS NULL OR trim(pf) = '' AS pf_empty,
    regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS x_ok,
    regexp_full_match(trim(v), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS v_ok,
    regexp_full_match(trim(i), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS i_ok,
    regexp_full_match(trim(pf), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AS pf_ok
  FROM f
), r AS (
  SELECT *,
    CASE WHEN bad_json THEN 'invalid_json'
         WHEN meter_id IS NULL THEN 'missing_field:meter_id'
         WHEN e IS NULL THEN 'missing_field:energy_consumed_kwh'
         WHEN ts IS NULL THEN 'missing_field:timestamp'
         WHEN NOT e_ok THEN 'invalid_number:energy_consumed_kwh'
         WHEN t IS NULL THEN 'invalid_timestamp'
         WHEN NOT x_empty AND NOT x_ok THEN 'invalid_number:expected_consumption_kwh'
         WHEN NOT v_empty AND NOT v_ok THEN 'invalid_number:voltage_v'
         WHEN NOT i_empty AND NOT i_ok THEN 'invalid_number:current_a'
         WHEN NOT pf_empty AND NOT pf_ok THEN 'invalid_number:power_factor' END AS reject_reason
  FROM g
), validated AS (
  SELECT post_id, received_at, reject_reason,
    CASE WHEN reject_reason IS NULL THEN meter_id END AS meter_id,
    CASE WHEN reject_reason IS NULL THEN t END AS "timestamp",
    CASE WHEN reject_reason IS NULL THEN trim(e)::DOUBLE END AS energy_consumed_kwh,
    CASE WHEN reject_reason IS NULL AND NOT x_empty THEN trim(x)::DOUBLE END AS expected_consumption_kwh,
    CASE WHEN reject_reason IS NULL AND NOT v_empty THEN trim(v)::DOUBLE END AS voltage_v,
    CASE WHEN reject_reason IS NULL AND NOT i_empty THEN trim(i)::DOUBLE END AS current_a,
    CASE WHEN reject_reason IS NULL AND NOT pf_empty THEN trim(pf)::DOUBLE END AS power_factor,
    CASE WHEN reject_reason IS NULL THEN coalesce(src, 'manual') END AS reading_source
  FROM r
)
, cand AS (
  SELECT v.* FROM validated v
  WHERE reject_reason IS NULL
    AND EXISTS (SELECT 1 FROM meters m WHERE m.meter_id = v.meter_id)
    AND NOT EXISTS (SELECT 1 FROM meter_readings s WHERE s.meter_id = v.meter_id AND s."timestamp" = v."timestamp")
), acc AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, "timestamp" ORDER BY received_at, post_id) AS rn FROM cand)
  WHERE rn = 1
), scored AS (
  SELECT *, expected_consumption_kwh - energy_consumed_kwh AS consumption_deviation,
    CASE WHEN expected_consumption_kwh > 0
         THEN (expected_consumption_kwh - energy_consumed_kwh) / expected_consumption_kwh * 100.0e0 END AS d
  FROM acc
), det AS (
  SELECT post_id, received_at, meter_id, "timestamp", energy_consumed_kwh, expected_consumption_kwh, voltage_v, current_a,
    power_factor, reading_source, consumption_deviation, d AS deviation_percentage,
    CASE WHEN energy_consumed_kwh <= 0.01e0 THEN 0.8e0
         WHEN d > 50 THEN least(0.7e0 + (d - 50) * 0.01e0, 1.0e0)
         WHEN d > 20 THEN 0.3e0 + (d - 20) * 0.02e0
         WHEN voltage_v IS NOT NULL AND current_a IS NOT NULL AND (voltage_v < 200 OR voltage_v > 250) THEN 0.4e0
         WHEN voltage_v IS NOT NULL AND current_a IS NOT NULL AND current_a < 0.1e0 THEN 0.6e0
         ELSE 0.1e0 END AS theft_probability,
    CASE WHEN energy_consumed_kwh <= 0.01e0 THEN true WHEN d > 50 THEN true WHEN d > 20 THEN d > 40
         WHEN voltage_v IS NOT NULL AND current_a IS NOT NULL AND (voltage_v < 200 OR voltage_v > 250) THEN false
         WHEN voltage_v IS NOT NULL AND current_a IS NOT NULL AND current_a < 0.1e0 THEN true ELSE false END AS theft_detected,
    CASE WHEN energy_consumed_kwh <= 0.01e0 OR d > 20
              OR (voltage_v IS NOT NULL AND current_a IS NOT NULL AND (voltage_v < 200 OR voltage_v > 250 OR current_a < 0.1e0))
         THEN true ELSE false END AS anomaly_detected,
    'rule_based' AS model_used
  FROM scored
)
SELECT meter_id, "timestamp", energy_consumed_kwh, expected_consumption_kwh, voltage_v, current_a, power_factor,
  energy_purchased_kwh, reading_source, data_quality_flag, created_at FROM meter_readings
UNION ALL
SELECT meter_id, "timestamp", energy_consumed_kwh, expected_consumption_kwh, voltage_v, current_a, power_factor,
  NULL::DOUBLE, reading_source, true, received_at FROM det
