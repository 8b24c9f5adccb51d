SELECT store_code, (row_number() OVER (PARTITION BY store_code ORDER BY sum(amount) DESC, sku))::INT AS place, sku,
       count(*) AS n_purchases, sum(amount)::DECIMAL(22, 2) AS revenue,
       (sum(sum(amount)) OVER (PARTITION BY store_code))::DECIMAL(22, 2) AS store_revenue
FROM crm_purchases
WHERE store_code IS NOT NULL AND sku IS NOT NULL AND amount IS NOT NULL
GROUP BY store_code, sku
QUALIFY place <= 10
