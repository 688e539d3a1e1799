-- Null, unparseable and parsed money values per feed and column (DuckDB dialect),
-- written independently of the DataFrame plan and used to test it.
SELECT 'marketplace' AS feed, 'net_amount' AS column_name, count(*) FILTER (WHERE net_amount IS NULL) AS null_values, count(*) FILTER (WHERE net_amount IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NULL) AS bad_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NOT NULL) AS parsed_values FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(buyer_ref, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn FROM marketplace_lines) WHERE rn = 1)
UNION ALL
SELECT 'marketplace' AS feed, 'item_subtotal' AS column_name, count(*) FILTER (WHERE item_subtotal IS NULL) AS null_values, count(*) FILTER (WHERE item_subtotal IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NULL) AS bad_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NOT NULL) AS parsed_values FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(buyer_ref, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn FROM marketplace_lines) WHERE rn = 1)
UNION ALL
SELECT 'marketplace' AS feed, 'postage_packaging' AS column_name, count(*) FILTER (WHERE postage_packaging IS NULL) AS null_values, count(*) FILTER (WHERE postage_packaging IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NULL) AS bad_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NOT NULL) AS parsed_values FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(buyer_ref, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn FROM marketplace_lines) WHERE rn = 1)
UNION ALL
SELECT 'marketplace' AS feed, 'final_value_fee_fixed' AS column_name, count(*) FILTER (WHERE final_value_fee_fixed IS NULL) AS null_values, count(*) FILTER (WHERE final_value_fee_fixed IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NULL) AS bad_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NOT NULL) AS parsed_values FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(buyer_ref, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn FROM marketplace_lines) WHERE rn = 1)
UNION ALL
SELECT 'marketplace' AS feed, 'final_value_fee_variable' AS column_name, count(*) FILTER (WHERE final_value_fee_variable IS NULL) AS null_values, count(*) FILTER (WHERE final_value_fee_variable IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NULL) AS bad_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NOT NULL) AS parsed_values FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(buyer_ref, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn FROM marketplace_lines) WHERE rn = 1)
UNION ALL
SELECT 'marketplace' AS feed, 'regulatory_fee' AS column_name, count(*) FILTER (WHERE regulatory_fee IS NULL) AS null_values, count(*) FILTER (WHERE regulatory_fee IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NULL) AS bad_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NOT NULL) AS parsed_values FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(buyer_ref, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn FROM marketplace_lines) WHERE rn = 1)
UNION ALL
SELECT 'backoffice' AS feed, 'shipping_cost' AS column_name, count(*) FILTER (WHERE shipping_cost IS NULL) AS null_values, count(*) FILTER (WHERE shipping_cost IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(shipping_cost, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(shipping_cost, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NULL) AS bad_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(shipping_cost, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(shipping_cost, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NOT NULL) AS parsed_values FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(location, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_sales, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(owner, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(shipping_cost, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn FROM backoffice_lines) WHERE rn = 1)
UNION ALL
SELECT 'backoffice' AS feed, 'order_price' AS column_name, count(*) FILTER (WHERE order_price IS NULL) AS null_values, count(*) FILTER (WHERE order_price IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(order_price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(order_price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NULL) AS bad_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(order_price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(order_price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NOT NULL) AS parsed_values FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(location, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_sales, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(owner, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(shipping_cost, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn FROM backoffice_lines) WHERE rn = 1)
UNION ALL
SELECT 'backoffice' AS feed, 'net_sales' AS column_name, count(*) FILTER (WHERE net_sales IS NULL) AS null_values, count(*) FILTER (WHERE net_sales IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(net_sales, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(net_sales, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NULL) AS bad_values, count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(net_sales, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(net_sales, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) IS NOT NULL) AS parsed_values FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(location, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_sales, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(owner, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(shipping_cost, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn FROM backoffice_lines) WHERE rn = 1)
