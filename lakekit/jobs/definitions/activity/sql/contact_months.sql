SELECT contact_id,
       trunc(CAST(occurred_at AS DATE), 'month') AS month,
       CASE
           WHEN count(*) > :plausible_per_contact THEN raise_error('A contact has implausibly many interactions')
           ELSE count(*)
       END AS n_interactions
FROM distinct_interactions
GROUP BY ALL
