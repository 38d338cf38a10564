-- Located transformers (no text or box filter given).
SELECT transformer_id, latitude, longitude, district, province, capacity_kva, status, coalesce(nullif(concat_ws(', ', nullif(address, ''), nullif(district, ''), nullif(province, '')), ''), 'Location not specified') AS full_location
FROM transformers WHERE latitude IS NOT NULL AND longitude IS NOT NULL
