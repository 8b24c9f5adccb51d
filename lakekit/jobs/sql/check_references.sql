WITH keys AS (
    SELECT table_name, 'contact_id' AS column_name, contact_id::VARCHAR AS key,
           contact_id IN (SELECT contact_id FROM contact_snapshots) AS is_found
    FROM (
        SELECT 'crm_interactions' AS table_name, contact_id FROM crm_interactions
        UNION ALL SELECT 'crm_purchases', contact_id FROM crm_purchases
        UNION ALL SELECT 'support_tickets', contact_id FROM support_tickets
    )
    UNION ALL
    SELECT 'contact_snapshots', 'account_id', account_id::VARCHAR, account_id IN (SELECT account_id FROM crm_accounts)
    FROM contact_snapshots
    UNION ALL
    SELECT 'crm_accounts', 'parent_account_id', parent_account_id::VARCHAR,
           parent_account_id IN (SELECT account_id FROM crm_accounts)
    FROM crm_accounts
    UNION ALL
    SELECT 'crm_purchases', 'store_code', store_code, store_code IN (SELECT store_code FROM crm_stores)
    FROM crm_purchases
)
SELECT table_name, column_name, count(*) AS n_rows, count(*) - count(key) AS n_null,
       count(key) FILTER (NOT is_found) AS n_orphan_rows, count(DISTINCT key) FILTER (NOT is_found) AS n_orphan_keys
FROM keys
GROUP BY ALL
