-- needs: latest_people
WITH persons AS (
    SELECT
        try_cast(regexp_extract(height, '^\d{1,18}$') AS BIGINT) AS height,
        try_cast(regexp_extract(homeworld, '^\d{1,18}$') AS BIGINT) AS id
    FROM latest_people
),
worlds AS (
    SELECT id, record ->> 'name' AS origin
    FROM latest_records
    WHERE table_name = 'saga_planets'
)
SELECT
    CASE
        WHEN height > 200 THEN 'Tall'
        WHEN height >= 100 THEN 'Medium'
        WHEN height < 100 THEN 'Short'
        ELSE 'Unknown'
    END AS height_category,
    count(*) AS entity_count,
    (20 * sum(height) + count(height)) // (2 * count(height)) / 10 AS avg_height_cm,
    min(height) AS min_height_cm,
    max(height) AS max_height_cm,
    count(origin) AS with_origin
FROM persons
LEFT JOIN worlds USING (id)
GROUP BY ALL
