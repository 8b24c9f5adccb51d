WITH buyers AS (
    SELECT contact_id, (DATE '2025-01-01' - max(purchased_at::DATE))::INT AS recency_days,
           count(DISTINCT purchased_at::DATE) AS frequency, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
    FROM crm_purchases
    WHERE contact_id IS NOT NULL AND purchased_at < '2025-01-01'
    GROUP BY contact_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM buyers
