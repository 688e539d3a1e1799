-- Lines dropped as duplicates with the stored line they repeat (DuckDB dialect),
-- written independently of the DataFrame plan and used to test it.
WITH pos AS (
  SELECT DISTINCT ON (upload_id, line_no) upload_id, line_no, received_at, md5(coalesce(replace(replace(lower(regexp_replace(buyer_ref, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_fixed, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(final_value_fee_variable, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_subtotal, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(item_title, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(net_amount, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(order_number, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(postage_packaging, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(regulatory_fee, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(sku, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(transaction_date, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(lower(regexp_replace(type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '\', '\\'), '|', '\|'), '\N')) AS fp, md5(coalesce(replace(replace(CAST(buyer_ref AS VARCHAR), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(CAST(final_value_fee_fixed AS VARCHAR), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(CAST(final_value_fee_variable AS VARCHAR), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(CAST(item_id AS VARCHAR), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(CAST(item_subtotal AS VARCHAR), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(CAST(item_title AS VARCHAR), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(CAST(net_amount AS VARCHAR), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(CAST(order_number AS VARCHAR), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(CAST(postage_packaging AS VARCHAR), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(CAST(regulatory_fee AS VARCHAR), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(CAST(sku AS VARCHAR), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(CAST(transaction_date AS VARCHAR), '\', '\\'), '|', '\|'), '\N') || '|' || coalesce(replace(replace(CAST(type AS VARCHAR), '\', '\\'), '|', '\|'), '\N')) AS ex
  FROM marketplace_lines
), kept AS (
  SELECT fp, arg_min(upload_id, (received_at, upload_id, line_no)) AS k_up, arg_min(line_no, (received_at, upload_id, line_no)) AS k_line,
         arg_min(ex, (received_at, upload_id, line_no)) AS k_ex
  FROM pos GROUP BY fp
)
SELECT upload_id, line_no, k_up AS kept_upload_id, k_line AS kept_line_no,
       CASE WHEN k_up = upload_id THEN 'same_file' ELSE 'earlier_file' END AS kind, k_ex = ex AS exact_copy
FROM pos JOIN kept USING (fp) WHERE NOT (upload_id = k_up AND line_no = k_line)
