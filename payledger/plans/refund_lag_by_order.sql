-- Days from first sale to first refund per refunded order (DuckDB dialect),
-- written independently of the DataFrame plan and used to test it.
WITH m AS (
  SELECT coalesce(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'nan') AS order_key, lower(type) AS kind, coalesce(CASE WHEN regexp_full_match(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{1,2} [A-Za-z]{3} [0-9]{4})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2} [A-Za-z]{3} [0-9]{4})', 1), '%d %b %Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%d/%m/%Y') AS DATE) END) AS d, received_at, upload_id
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(buyer_ref, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn FROM marketplace_lines) WHERE rn = 1)
)
SELECT order_key, min(d) FILTER (WHERE kind = 'order') AS sale_date, min(d) FILTER (WHERE kind = 'refund') AS refund_date,
       CAST(min(d) FILTER (WHERE kind = 'refund') - min(d) FILTER (WHERE kind = 'order') AS INTEGER) AS days_to_refund,
       min(received_at) FILTER (WHERE kind = 'refund') AS refund_received,
       min((received_at, upload_id)) FILTER (WHERE kind = 'refund') > min((received_at, upload_id)) FILTER (WHERE kind = 'order') AS late
FROM m WHERE kind IN ('order', 'refund') GROUP BY order_key
HAVING count(*) FILTER (WHERE kind = 'refund') > 0 AND count(*) FILTER (WHERE kind = 'order') > 0
