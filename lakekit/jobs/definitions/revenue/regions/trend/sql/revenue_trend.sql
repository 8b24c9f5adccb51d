SELECT month,
       region_name,
       n_purchases,
       n_stores,
       revenue,
       CASE WHEN lag(month) OVER by_month = add_months(month, -1) THEN lag(revenue) OVER by_month END
           AS previous_revenue
FROM region_months
WINDOW by_month AS (PARTITION BY region_name ORDER BY month)
