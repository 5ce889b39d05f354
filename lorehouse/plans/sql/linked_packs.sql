SELECT
    code AS pack_code,
    cycle_code,
    try_cast(regexp_extract(date_release, '^\d{4}-\d\d-\d\d$') AS DATE) AS release_date
FROM raw_packs
QUALIFY row_number() OVER (PARTITION BY code ORDER BY id) = 1
