SELECT trunc(day, 'month') AS month,
       region_name,
       sum(n_purchases) AS n_purchases,
       count(DISTINCT store_code) AS n_stores,
       CAST(sum(revenue) AS DECIMAL(22, 2)) AS revenue
FROM store_days
LEFT JOIN crm_stores USING (store_code)
GROUP BY ALL
