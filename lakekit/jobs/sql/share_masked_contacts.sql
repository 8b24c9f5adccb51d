SELECT sha256('demo-salt:' || contact_id) AS contact_token,
       CASE WHEN contains(email, '@') THEN
           sha256('demo-salt:'
               || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
       END AS email_token,
       address.region_name, address.postcode[1:2] AS postcode_area, segment, opted_in
FROM @contact_states
WHERE age = 1
