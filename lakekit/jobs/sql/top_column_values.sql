WITH texts AS (
    SELECT 'contact_snapshots' AS table_name, full_name, email, phone, segment FROM contact_snapshots
    UNION ALL BY NAME
    SELECT 'crm_purchases' AS table_name, store_code, sku, note, file_name FROM crm_purchases
    UNION ALL BY NAME
    SELECT 'crm_leads' AS table_name, lead_source, industry, region_name, plan_tier FROM crm_leads
),
cells AS (
    UNPIVOT (SELECT *, count(*) OVER (PARTITION BY table_name) AS n FROM texts)
    ON COLUMNS(* EXCLUDE (table_name, n)) INTO NAME column_name VALUE column_value
)
SELECT table_name, column_name,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, column_value))::INT AS place,
       column_value, count(*) AS n_rows, count(*) / max(n) AS share
FROM cells
GROUP BY table_name, column_name, column_value
QUALIFY place <= 10
