WITH leads AS (
    SELECT *, created_at < '2024-10-01' AS is_training
    FROM crm_leads
    WHERE created_at >= '2024-10-01' OR converted IS NOT NULL
),
counts AS (
    SELECT feature, feature_value,
           count(*) FILTER (is_training) AS n_train, count(*) FILTER (NOT is_training) AS n_scored
    FROM (
        SELECT is_training, unnest(['lead_source', 'industry', 'region_name']) AS feature,
               unnest([lead_source, industry, region_name]) AS feature_value
        FROM leads
    )
    GROUP BY ALL
)
SELECT *,
       n_train / nullif((SELECT count(*) FROM leads WHERE is_training), 0) AS train_share,
       n_scored / nullif((SELECT count(*) FROM leads WHERE NOT is_training), 0) AS scored_share,
       n_train = 0 AS unseen
FROM counts
