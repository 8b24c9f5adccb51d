WITH states AS @contact_states,
compared AS (
    SELECT contact_id,
           CASE WHEN o.age IS NULL THEN 'added' WHEN n.age IS NULL THEN 'removed' ELSE 'changed' END AS change,
           concat_ws(
               ',',
               if(o.full_name IS DISTINCT FROM n.full_name, 'full_name', NULL),
               if(o.email IS DISTINCT FROM n.email, 'email', NULL),
               if(o.phone IS DISTINCT FROM n.phone, 'phone', NULL),
               if(o.account_id IS DISTINCT FROM n.account_id, 'account_id', NULL),
               if(o.segment IS DISTINCT FROM n.segment, 'segment', NULL),
               if(o.opted_in IS DISTINCT FROM n.opted_in, 'opted_in', NULL),
               if(o.credit_limit IS DISTINCT FROM n.credit_limit, 'credit_limit', NULL),
               if(o.address IS DISTINCT FROM n.address, 'address', NULL),
               if(o.tags IS DISTINCT FROM n.tags, 'tags', NULL)
           ) AS differing
    FROM (FROM states WHERE age = 2) o
    FULL JOIN (FROM states WHERE age = 1) n USING (contact_id)
)
SELECT contact_id, change, if(change = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE change <> 'changed' OR differing <> ''
