WITH days AS (
    SELECT store_code, unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day
    FROM crm_stores
),
sold AS (
    SELECT store_code, purchased_at::DATE AS sold_on, sum(amount) AS amount
    FROM crm_purchases
    WHERE year(purchased_at) = 2024
    GROUP BY ALL
)
SELECT d.store_code, day,
       coalesce(sum(amount) FILTER (sold_on = day), 0)::DECIMAL(22, 2) AS revenue,
       coalesce(sum(amount) FILTER (sold_on >= day - 27), 0)::DECIMAL(22, 2) AS revenue_28d,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue_ytd
FROM days d
LEFT JOIN sold s ON s.store_code = d.store_code AND sold_on <= day
GROUP BY d.store_code, day
