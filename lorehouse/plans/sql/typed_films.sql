SELECT
    id AS film_id,
    title,
    director,
    producer,
    opening_crawl,
    try_cast(regexp_extract(episode_id, '^\d{1,18}$') AS BIGINT) AS episode_id,
    try_cast(regexp_extract(release_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS release_date,
    try_cast(
        regexp_extract(created, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?Z$') AS TIMESTAMPTZ
    ) AS created_at,
    coalesce(
        json_extract(
            try_cast(COLUMNS(['characters', 'planets', 'starships', 'vehicles', 'species']) AS JSON), '$[*]'
        ),
        []
    )
FROM raw_films
