-- needs: landed_records
WITH texts AS (
    SELECT
        pull_no,
        id,
        record ->> 'name' AS name,
        record ->> 'height' AS height,
        record ->> 'mass' AS mass,
        regexp_replace(
            record ->> 'homeworld', '(?s)^https://saga\.example/api/(.*/)?([^/]+)$', '\2'
        ) AS homeworld
    FROM landed_records
    WHERE table_name = 'saga_people'
),
typed AS (
    SELECT
        pull_no,
        id,
        name,
        try_cast(regexp_extract(height, '^\d{1,18}$') AS BIGINT) AS height,
        try_cast(regexp_extract(mass, '^\d{1,18}$') AS BIGINT) AS mass,
        try_cast(regexp_extract(homeworld, '^\d{1,18}$') AS BIGINT) AS homeworld
    FROM texts
)
SELECT
    pull_no,
    CASE
        WHEN t.id IS NULL THEN 'Missing id'
        WHEN t.name IS NULL THEN 'Missing name'
        WHEN height IS NULL THEN 'Missing height'
        WHEN trim(t.name, ' ') = '' THEN 'Empty name'
        WHEN mass = 0 THEN 'Invalid mass'
        WHEN height = 0 THEN 'Invalid height'
        WHEN homeworld IS NOT NULL AND p.id IS NULL THEN 'Unknown homeworld'
        ELSE 'Valid'
    END AS validation_status,
    count(*) AS record_count
FROM typed t
LEFT JOIN raw_planets p ON p.id = t.homeworld
GROUP BY ALL
