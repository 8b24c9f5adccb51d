WITH bought AS (
    SELECT contact_id, amount, date_trunc('month', purchased_at)::DATE AS month,
           date_trunc('month', min(purchased_at) OVER (PARTITION BY contact_id))::DATE AS cohort_month
    FROM crm_purchases
    WHERE contact_id IS NOT NULL AND purchased_at IS NOT NULL AND amount > 0
),
sizes AS (SELECT cohort_month, count(DISTINCT contact_id) AS cohort_size FROM bought GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       count(DISTINCT contact_id) AS n_buyers, count(DISTINCT contact_id) / cohort_size AS retention,
       sum(amount)::DECIMAL(22, 2) AS revenue
FROM bought
JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
