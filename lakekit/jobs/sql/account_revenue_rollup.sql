WITH RECURSIVE members AS (
    SELECT account_id AS head, account_id FROM crm_accounts
    UNION
    SELECT head, a.account_id FROM members m JOIN crm_accounts a ON a.parent_account_id = m.account_id
),
own AS (
    SELECT account_id, sum(amount) AS amount FROM crm_purchases JOIN @current_contacts USING (contact_id) GROUP BY ALL
)
SELECT head AS account_id,
       coalesce(sum(amount) FILTER (members.account_id = head), 0)::DECIMAL(22, 2) AS own_revenue,
       count(*) AS group_size, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS group_revenue
FROM members
LEFT JOIN own USING (account_id)
GROUP BY head
