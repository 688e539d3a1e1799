-- Listed stock value per trimmed SKU (DuckDB dialect),
-- written independently of the DataFrame plan and used to test it.
SELECT regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS sku, sum(coalesce((CASE WHEN regexp_full_match(regexp_replace(quantity, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(quantity, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END), 0) * coalesce((CASE WHEN regexp_full_match(regexp_replace(price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END), 0)) AS stock_value, count(*) AS listings
FROM listings WHERE sku IS NOT NULL GROUP BY 1
