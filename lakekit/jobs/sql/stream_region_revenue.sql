SELECT purchased_at::DATE AS day, region_name, count(*) AS n_purchases,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue,
       coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(22, 2) AS refunds
FROM crm_purchases
LEFT JOIN crm_stores USING (store_code)
GROUP BY ALL
