SELECT CAST(purchased_at AS DATE) AS day, store_code, count(*) AS n_purchases, coalesce(sum(amount), 0) AS revenue
FROM crm_purchases
WHERE purchased_at IS NOT NULL
GROUP BY ALL
