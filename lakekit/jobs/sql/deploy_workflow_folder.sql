WITH months AS (
    SELECT date_trunc('month', purchased_at)::DATE AS month, region_name, count(*) AS n_purchases,
           count(DISTINCT store_code) AS n_stores, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM crm_purchases
    LEFT JOIN crm_stores USING (store_code)
    WHERE purchased_at IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.revenue AS previous_revenue
FROM months m
LEFT JOIN months p ON p.region_name IS NOT DISTINCT FROM m.region_name AND p.month = m.month - INTERVAL 1 MONTH
