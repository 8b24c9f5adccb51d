SELECT row_number() OVER (
           ORDER BY try_cast(regexp_extract(file_name, '\.(\d{1,18})\.parquet$', 1) AS BIGINT) NULLS LAST,
                    file_name, row_in_file, purchase_id
       ) - 1 AS row_index,
       purchase_id, contact_id, store_code, sku, quantity, amount, purchased_at, note
FROM crm_purchases
