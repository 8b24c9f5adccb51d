WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS n_buyers
    FROM (SELECT DISTINCT contact_id, sku FROM crm_purchases WHERE contact_id IS NOT NULL AND amount > 0)
)
SELECT a.sku, (row_number() OVER (PARTITION BY a.sku ORDER BY count(*) DESC, b.sku))::INT AS place, b.sku AS other_sku,
       count(*) AS n_both, a.n_buyers, count(*) / a.n_buyers AS share
FROM bought a
JOIN bought b ON a.contact_id = b.contact_id AND a.sku <> b.sku
GROUP BY a.sku, b.sku, a.n_buyers
HAVING count(*) >= 2
QUALIFY place <= 5
