-- New, already-stored and repeated lines per upload of both feeds (DuckDB dialect),
-- written independently of the DataFrame plan and used to test it.
SELECT upload_id, 'marketplace' AS feed, sum(n) AS line_count,
       count(*) FILTER (WHERE is_new) AS new_lines, count(*) FILTER (WHERE NOT is_new) AS skipped_lines,
       sum(n) - count(*) AS in_file_repeats
FROM (SELECT upload_id, fp, n, (received_at, upload_id) = min((received_at, upload_id)) OVER (PARTITION BY fp) AS is_new
      FROM (SELECT upload_id, received_at, md5(coalesce(replace(replace(lower(regexp_replace(buyer_ref, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) AS fp, count(*) AS n FROM marketplace_lines GROUP BY ALL))
GROUP BY upload_id
UNION ALL
SELECT upload_id, 'backoffice' AS feed, sum(n) AS line_count,
       count(*) FILTER (WHERE is_new) AS new_lines, count(*) FILTER (WHERE NOT is_new) AS skipped_lines,
       sum(n) - count(*) AS in_file_repeats
FROM (SELECT upload_id, fp, n, (received_at, upload_id) = min((received_at, upload_id)) OVER (PARTITION BY fp) AS is_new
      FROM (SELECT upload_id, received_at, md5(coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(location, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_sales, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(owner, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(shipping_cost, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) AS fp, count(*) AS n FROM backoffice_lines GROUP BY ALL))
GROUP BY upload_id
