SELECT purchase_id, newest.*
FROM (
    SELECT purchase_id,
           max_by(struct(store_code, amount, purchased_at), struct(uploaded_at, upload_id, position)) AS newest
    FROM uploaded_purchases
    WHERE purchase_id IS NOT NULL
    GROUP BY purchase_id
)
