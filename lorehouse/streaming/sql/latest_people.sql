-- needs: latest_records
SELECT
    id,
    record ->> 'name' AS name,
    record ->> 'height' AS height,
    record ->> 'mass' AS mass,
    record ->> 'gender' AS gender,
    regexp_replace(record ->> 'homeworld', '(?s)^https://saga\.example/api/(.*/)?([^/]+)$', '\2') AS homeworld,
    pull_no,
    response_id
FROM latest_records
WHERE table_name = 'saga_people'
