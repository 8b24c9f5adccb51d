SELECT date_trunc('hour', occurred_at) AS hour_start, channel, count(*) AS n_interactions,
       count(*) FILTER (activity = 'checkout') AS n_checkouts
FROM @timely_interactions
GROUP BY ALL
