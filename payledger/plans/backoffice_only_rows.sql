-- Ledger rows of sales made elsewhere (DuckDB dialect),
-- written independently of the DataFrame plan and used to test it.
SELECT source, upload_id, line_no, order_number, owner, sku, item_title, transaction_date, net_amount, shipping_cost, customer_payout FROM (WITH settings AS (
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
),
charged AS (
  SELECT o.*, s.*,
         CASE WHEN full_refund THEN 0 ELSE item_subtotal END AS subtotal,
         CASE WHEN has_refund THEN s.fee ELSE 0 END AS refund_fee,
         CASE WHEN full_refund AND NOT has_label THEN
              CASE WHEN ship > 0 THEN ship WHEN ship <= 0 THEN s.ret_default ELSE 0 END ELSE 0 END AS return_postage
  FROM orders o, settings s
),
vat_base AS (
  SELECT *, (CASE WHEN full_refund THEN 0 ELSE item_subtotal END) >= threshold AND NOT has_refund AS vat_applicable,
         CASE vat_method WHEN 'Based on Net Sales' THEN net_amount WHEN 'Based on Order Value' THEN subtotal
              ELSE net_amount - coalesce(ship, 0) - refund_fee + return_postage END AS base,
         net_amount - coalesce(ship, 0) - refund_fee - return_postage AS pre_vat
  FROM charged
),
fractions AS (
  SELECT *,
         CASE WHEN vat_applicable THEN CAST(base * rate * 100000000 AS HUGEINT) ELSE 0 END AS vnum,
         CAST((100 + rate) * 10000 AS HUGEINT) * 100 AS vden
  FROM vat_base
),
pennies AS (
  SELECT *,
         -- payout in pennies = (pre_vat * 1e4 * (den/100) - vnum) / den
         CAST(pre_vat * 10000 AS HUGEINT) * (vden // 100) - vnum AS pnum
  FROM fractions
),
rounded AS (
  SELECT *,
         sign(vnum) * (abs(vnum) // vden + CASE WHEN 2 * (abs(vnum) % vden) > vden OR (2 * (abs(vnum) % vden) = vden AND (abs(vnum) // vden) % 2 = 1) THEN 1 ELSE 0 END) AS vat_p,
         sign(pnum) * (abs(pnum) // vden + CASE WHEN 2 * (abs(pnum) % vden) > vden OR (2 * (abs(pnum) % vden) = vden AND (abs(pnum) // vden) % 2 = 1) THEN 1 ELSE 0 END) AS pay_p
  FROM pennies
),
market AS (
  SELECT 'marketplace' AS source, upload_id, line_no, order_key AS order_number, coalesce(bo_owner, 'Unknown') AS owner,
         coalesce(CASE WHEN bo_sku IS NOT NULL AND bo_sku NOT IN ('', '-', '--', 'Unknown SKU', 'nan') THEN regexp_replace(bo_sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') END, line_sku) AS sku,
         txn_date AS transaction_date, coalesce(regexp_replace(title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), 'N/A') AS item_title,
         net_amount, coalesce(ship, 0) AS shipping_cost, subtotal AS item_subtotal, postage_packaging,
         final_value_fee_fixed, final_value_fee_variable, regulatory_fee, refund_fee, return_postage,
         CASE WHEN vat_applicable THEN '' ELSE 'Under Global Scheme' END AS vat_global_scheme,
         CAST(vat_p AS DECIMAL(18,2)) / 100 AS vat_amount, CAST(vat_p AS DECIMAL(18,2)) / 100 AS vat_deductible,
         CAST(pay_p AS DECIMAL(18,2)) / 100 AS customer_payout, has_refund, vat_applicable
  FROM rounded
),
manual AS (
  SELECT 'manual' AS source, upload_id, line_no, order_key AS order_number, coalesce(owner, 'Unknown') AS owner, sku,
         DATE '2026-02-01' AS transaction_date, item_title, coalesce(order_price, 0) AS net_amount,
         coalesce(shipping_cost, 0) AS shipping_cost, 0 AS item_subtotal, 0 AS postage_packaging, 0 AS final_value_fee_fixed,
         0 AS final_value_fee_variable, 0 AS regulatory_fee, 0 AS refund_fee, 0 AS return_postage, '' AS vat_global_scheme,
         0 AS vat_amount, 0 AS vat_deductible, coalesce(order_price, 0) - coalesce(shipping_cost, 0) AS customer_payout,
         false AS has_refund, false AS vat_applicable
  FROM b WHERE is_manual
),
office_only AS (
  SELECT 'backoffice_only' AS source, upload_id, line_no, order_key AS order_number, coalesce(owner, 'Unknown') AS owner, sku,
         coalesce(order_date, DATE '2026-02-01') AS transaction_date, item_title,
         CASE WHEN net_sales > 0 THEN net_sales ELSE coalesce(order_price, 0) END AS net_amount,
         coalesce(shipping_cost, 0) AS shipping_cost, 0 AS item_subtotal, 0 AS postage_packaging, 0 AS final_value_fee_fixed,
         0 AS final_value_fee_variable, 0 AS regulatory_fee, 0 AS refund_fee, 0 AS return_postage, '' AS vat_global_scheme,
         0 AS vat_amount, 0 AS vat_deductible,
         CASE WHEN net_sales > 0 THEN net_sales ELSE coalesce(order_price, 0) END - coalesce(shipping_cost, 0) AS customer_payout,
         false AS has_refund, false AS vat_applicable
  FROM b WHERE NOT is_manual AND order_key NOT IN (SELECT order_key FROM m)
),
ledger AS (
  SELECT * FROM market UNION ALL BY NAME SELECT * FROM manual UNION ALL BY NAME SELECT * FROM office_only
)
SELECT source, upload_id, line_no, order_number, owner, sku, transaction_date, item_title,
       CAST(round_even(CAST(net_amount AS DECIMAL(38,4)), 2) AS DECIMAL(18,2)) AS net_amount, CAST(round_even(CAST(shipping_cost AS DECIMAL(38,4)), 2) AS DECIMAL(18,2)) AS shipping_cost, CAST(round_even(CAST(item_subtotal AS DECIMAL(38,4)), 2) AS DECIMAL(18,2)) AS item_subtotal, CAST(round_even(CAST(postage_packaging AS DECIMAL(38,4)), 2) AS DECIMAL(18,2)) AS postage_packaging, CAST(round_even(CAST(final_value_fee_fixed AS DECIMAL(38,4)), 2) AS DECIMAL(18,2)) AS final_value_fee_fixed, CAST(round_even(CAST(final_value_fee_variable AS DECIMAL(38,4)), 2) AS DECIMAL(18,2)) AS final_value_fee_variable, CAST(round_even(CAST(regulatory_fee AS DECIMAL(38,4)), 2) AS DECIMAL(18,2)) AS regulatory_fee, CAST(round_even(CAST(refund_fee AS DECIMAL(38,4)), 2) AS DECIMAL(18,2)) AS refund_fee, CAST(round_even(CAST(return_postage AS DECIMAL(38,4)), 2) AS DECIMAL(18,2)) AS return_postage,
       vat_global_scheme,
       CAST(vat_amount AS DECIMAL(18,2)) AS vat_amount, CAST(vat_deductible AS DECIMAL(18,2)) AS vat_deductible,
       CAST(round_even(CAST(customer_payout AS DECIMAL(38,4)), 2) AS DECIMAL(18,2)) AS customer_payout,
       has_refund, vat_applicable
FROM ledger) AS ledger WHERE source = 'backoffice_only'
