-- Centre of each named district: mean position of its located transformers.
SELECT district, province,
  round(avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude END), 8)::DECIMAL(10, 8) AS center_latitude,
  round(avg(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude END), 8)::DECIMAL(11, 8) AS center_longitude,
  count(*)::BIGINT AS transformer_count,
  count_if(latitude IS NOT NULL AND longitude IS NOT NULL)::BIGINT AS located_count
FROM transformers
WHERE district IS NOT NULL AND district <> '' AND province IS NOT NULL AND province <> ''
GROUP BY district, province
