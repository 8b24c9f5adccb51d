SELECT region_name, segment, count(*) AS n_purchases, count(DISTINCT contact_id) AS n_contacts,
       sum(amount)::DECIMAL(22, 2) AS revenue
FROM crm_purchases
LEFT JOIN crm_stores USING (store_code)
LEFT JOIN (FROM @contact_states WHERE age = 1) USING (contact_id)
WHERE year(purchased_at) = 2024
GROUP BY ALL
