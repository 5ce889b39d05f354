SELECT
    id AS pack_id,
    code AS pack_code,
    name AS pack_name,
    cycle_code,
    try_cast(regexp_extract(cycle_position, '^\d{1,18}$') AS BIGINT) AS cycle_position,
    try_cast(regexp_extract(pack_size, '^\d{1,18}$') AS BIGINT) AS pack_size,
    try_cast(regexp_extract(date_release, '^\d{4}-\d\d-\d\d$') AS DATE) AS release_date
FROM raw_packs
