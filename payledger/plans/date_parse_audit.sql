-- Parsed, unparseable and missing dates per feed and month (DuckDB dialect),
-- written independently of the DataFrame plan and used to test it.
SELECT 'marketplace' AS feed, strftime(d, '%Y-%m') AS month, count(*) FILTER (WHERE d IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE v IS NOT NULL AND d IS NULL) AS bad, count(*) FILTER (WHERE v IS NULL) AS missing
FROM (SELECT transaction_date AS v, coalesce(CASE WHEN regexp_full_match(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{1,2} [A-Za-z]{3} [0-9]{4})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2} [A-Za-z]{3} [0-9]{4})', 1), '%d %b %Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%d/%m/%Y') AS DATE) END) AS d FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(buyer_ref, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn FROM marketplace_lines) WHERE rn = 1)) GROUP BY ALL
UNION ALL
SELECT 'backoffice' AS feed, strftime(d, '%Y-%m') AS month, count(*) FILTER (WHERE d IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE v IS NOT NULL AND d IS NULL) AS bad, count(*) FILTER (WHERE v IS NULL) AS missing
FROM (SELECT order_date AS v, coalesce(CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{1,2} [A-Za-z]{3} [0-9]{4})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2} [A-Za-z]{3} [0-9]{4})', 1), '%d %b %Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%d/%m/%Y') AS DATE) END) AS d FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(location, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_sales, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(owner, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(shipping_cost, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn FROM backoffice_lines) WHERE rn = 1)) GROUP BY ALL
