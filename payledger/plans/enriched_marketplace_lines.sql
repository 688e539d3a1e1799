-- Marketplace lines with back-office owner, shipping and resolved SKU (DuckDB dialect),
-- written independently of the DataFrame plan and used to test it.
WITH settings AS (
  SELECT vat_method, CAST(vat_rate AS DECIMAL(9,4)) AS rate, CAST(vat_threshold AS DECIMAL(18,4)) AS threshold,
         CAST(refund_handling_fee AS DECIMAL(18,4)) AS fee, CAST(default_return_postage AS DECIMAL(18,4)) AS ret_default,
         list_filter(list_transform(string_split(coalesce(dispute_keywords, ''), ','), lambda x: lower(trim(x))), lambda x: x <> '') AS keywords
  FROM payout_settings ORDER BY saved_at DESC, settings_id DESC LIMIT 1
),
m_hist AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(buyer_ref, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn
    FROM marketplace_lines) WHERE rn = 1
),
b_hist AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY md5(coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(location, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_sales, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(owner, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(shipping_cost, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) ORDER BY received_at, upload_id, line_no) AS rn
    FROM backoffice_lines) WHERE rn = 1
),
m AS (
  SELECT upload_id, line_no, received_at, coalesce(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'nan') AS order_key, lower(type) AS kind,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{1,2} [A-Za-z]{3} [0-9]{4})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2} [A-Za-z]{3} [0-9]{4})', 1), '%d %b %Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%d/%m/%Y') AS DATE) END) AS txn_date, sku, item_title,
         coalesce((CASE WHEN regexp_full_match(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END), 0) AS net_amount, coalesce((CASE WHEN regexp_full_match(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END), 0) AS item_subtotal, coalesce((CASE WHEN regexp_full_match(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END), 0) AS postage_packaging, coalesce((CASE WHEN regexp_full_match(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END), 0) AS final_value_fee_fixed, coalesce((CASE WHEN regexp_full_match(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END), 0) AS final_value_fee_variable, coalesce((CASE WHEN regexp_full_match(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END), 0) AS regulatory_fee
  FROM m_hist
),
b AS (
  SELECT upload_id, line_no, received_at, coalesce(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'nan') AS order_key,
         starts_with(coalesce(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'nan'), 'MNL') AS is_manual, owner, sku, item_title,
         (CASE WHEN regexp_full_match(regexp_replace(shipping_cost, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(shipping_cost, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) AS shipping_cost, (CASE WHEN regexp_full_match(regexp_replace(order_price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(order_price, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) AS order_price, (CASE WHEN regexp_full_match(regexp_replace(net_sales, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(net_sales, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,4)) END) AS net_sales,
         coalesce(CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{1,2} [A-Za-z]{3} [0-9]{4})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2} [A-Za-z]{3} [0-9]{4})', 1), '%d %b %Y') AS DATE) END, CASE WHEN regexp_full_match(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?:[T ]+[0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?') THEN CAST(try_strptime(regexp_extract(regexp_replace(order_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})', 1), '%d/%m/%Y') AS DATE) END) AS order_date
  FROM b_hist
),
info AS (
  SELECT order_key,
         arg_min(owner, (received_at, upload_id, line_no)) FILTER (WHERE owner IS NOT NULL) AS owner,
         arg_min(sku, (received_at, upload_id, line_no)) FILTER (WHERE sku IS NOT NULL) AS sku,
         sum(coalesce(shipping_cost, 0)) AS shipping_cost
  FROM b WHERE NOT is_manual GROUP BY order_key
),
roll AS (
  SELECT order_key,
         arg_min(upload_id, (received_at, upload_id, line_no)) AS upload_id,
         arg_min(line_no, (received_at, upload_id, line_no)) AS line_no,
         arg_min(txn_date, (received_at, upload_id, line_no)) FILTER (WHERE txn_date IS NOT NULL) AS txn_date,
         arg_min(CASE WHEN sku IS NOT NULL AND sku NOT IN ('', '-', '--', 'Unknown SKU', 'nan') THEN regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') ELSE 'Unknown SKU' END,
                 (received_at, upload_id, line_no)) AS line_sku,
         arg_min(item_title, (received_at, upload_id, line_no)) FILTER (WHERE item_title IS NOT NULL AND item_title NOT IN ('', '--')) AS title,
         sum(net_amount) AS net_amount, sum(item_subtotal) AS item_subtotal, sum(postage_packaging) AS postage_packaging, sum(final_value_fee_fixed) AS final_value_fee_fixed, sum(final_value_fee_variable) AS final_value_fee_variable, sum(regulatory_fee) AS regulatory_fee,
         coalesce(bool_or(kind = 'refund'), false) AS any_refund, coalesce(bool_or(kind = 'postage label'), false) AS has_label,
         coalesce(bool_or(list_contains((SELECT keywords FROM settings), kind)), false) AS disputed
  FROM m GROUP BY order_key
),
orders AS (
  SELECT r.*, i.owner AS bo_owner, i.sku AS bo_sku, i.shipping_cost AS ship, i.order_key IS NOT NULL AS matched,
         any_refund AS has_refund, any_refund AND r.item_subtotal <= 0 AS full_refund
  FROM roll r LEFT JOIN info i USING (order_key)
)
SELECT upload_id, line_no, m.order_key, i.owner, i.shipping_cost, coalesce(CASE WHEN i.sku IS NOT NULL AND i.sku NOT IN ('', '-', '--', 'Unknown SKU', 'nan') THEN regexp_replace(i.sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') END, CASE WHEN m.sku IS NOT NULL AND m.sku NOT IN ('', '-', '--', 'Unknown SKU', 'nan') THEN regexp_replace(m.sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') END, 'Unknown SKU') AS resolved_sku FROM m LEFT JOIN info i USING (order_key)
