-- needs: landed_records
WITH entries AS (
    SELECT api_source, endpoint, pull_no, unnest(json_extract(doc, '$.results[*]')) ->> 'uid' AS uid
    FROM readable_responses
    WHERE kind = 'listing'
),
listed AS (
    SELECT DISTINCT api_source, endpoint, pull_no, try_cast(regexp_extract(uid, '^\d{1,18}$') AS BIGINT) AS id
    FROM entries
),
missing AS (
    SELECT *
    FROM listed
    ANTI JOIN landed_records USING (api_source, endpoint, pull_no, id)
    WHERE id IS NOT NULL
)
SELECT api_source, endpoint, m.pull_no, id, max(r.pull_no) FILTER (r.pull_no < m.pull_no) AS last_good_pull
FROM missing m
LEFT JOIN landed_records r USING (api_source, endpoint, id)
GROUP BY ALL
