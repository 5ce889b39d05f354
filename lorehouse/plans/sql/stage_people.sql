SELECT
    id AS people_id,
    name,
    birth_year,
    coalesce(lower(hair_color), 'unknown') AS hair_color,
    coalesce(lower(skin_color), 'unknown') AS skin_color,
    coalesce(lower(eye_color), 'unknown') AS eye_color,
    coalesce(lower(gender), 'unknown') AS gender,
    try_cast(regexp_extract(height, '^\d{1,18}$') AS BIGINT) AS height,
    try_cast(regexp_extract(mass, '^\d{1,18}$') AS BIGINT) AS mass,
    try_cast(regexp_extract(homeworld, '^\d{1,18}$') AS BIGINT) AS homeworld_id,
    try_cast(
        regexp_extract(created, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?Z$') AS TIMESTAMPTZ
    ) AS created_at,
    try_cast(
        regexp_extract(edited, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?Z$') AS TIMESTAMPTZ
    ) AS edited_at
FROM raw_people
