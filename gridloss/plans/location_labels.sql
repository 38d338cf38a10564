-- Display labels and a coordinate pair for every transformer.
SELECT transformer_id, coalesce(nullif(concat_ws(', ', nullif(address, ''), nullif(district, ''), nullif(province, '')), ''), 'Location not specified') AS full_location, CASE WHEN district IS NOT NULL AND district <> '' AND province IS NOT NULL AND province <> '' THEN district || ', ' || province WHEN district IS NOT NULL AND district <> '' THEN district WHEN address IS NOT NULL AND address <> '' THEN (CASE WHEN length(address) > 50 THEN substring(address, 1, 50) || '...' ELSE address END) ELSE 'Location not specified' END AS location_summary,
  CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN {'latitude': latitude, 'longitude': longitude} END AS coordinates
FROM transformers
