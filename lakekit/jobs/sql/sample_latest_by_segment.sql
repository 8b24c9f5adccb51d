SELECT contact_id, segment, count(*) OVER (PARTITION BY segment) AS segment_size,
       segment_size / least(segment_size, 100) AS weight
FROM @contact_states
WHERE age = 1
QUALIFY row_number() OVER (PARTITION BY segment ORDER BY sha256(contact_id::VARCHAR)) <= 100
