-- DuckDB's levenshtein counts bytes, so the edits are spelled out by character.
WITH names AS (
    SELECT contact_id, address.postcode, lower(trim(full_name, ' ')) AS name
    FROM @current_contacts
    WHERE address.postcode <> '' AND trim(full_name, ' ') <> ''
),
pairs AS (
    SELECT a.contact_id, b.contact_id AS other_contact_id, a.postcode, a.name AS x, b.name AS y
    FROM names a
    JOIN names b ON a.postcode = b.postcode AND a.contact_id < b.contact_id
    WHERE levenshtein(a.name, b.name) <= 4
)
SELECT contact_id, other_contact_id, postcode, (x <> y)::INT AS distance
FROM pairs
WHERE len([
    i FOR i IN range(greatest(len(x), len(y)))
    IF left(x, i) = left(y, i)
        AND (substr(x, i + 2) IN (substr(y, i + 1), substr(y, i + 2)) OR substr(x, i + 1) = substr(y, i + 2))
]) > 0
