SELECT grouping(region_name, store_format, month)::INT AS totalled, region_name, store_format, month,
       count(*) AS n_purchases, count(DISTINCT contact_id) AS n_contacts,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS revenue
FROM (SELECT *, date_trunc('month', purchased_at)::DATE AS month FROM crm_purchases)
LEFT JOIN crm_stores USING (store_code)
GROUP BY CUBE (region_name, store_format, month)
