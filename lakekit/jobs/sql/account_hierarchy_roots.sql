WITH RECURSIVE below AS (
    SELECT account_id, if(parent_account_id IS NULL, 'rooted', 'orphaned') AS status,
           account_id AS root_account_id, 0 AS depth
    FROM crm_accounts
    WHERE parent_account_id IS NULL OR parent_account_id NOT IN (SELECT account_id FROM crm_accounts)
    UNION ALL
    SELECT a.account_id, status, root_account_id, depth + 1
    FROM crm_accounts a
    JOIN below b ON a.parent_account_id = b.account_id
)
SELECT account_id, coalesce(status, 'loop') AS status, root_account_id, depth
FROM crm_accounts
LEFT JOIN below USING (account_id)
