SELECT
    id AS craft_id,
    kind,
    name AS craft_name,
    model,
    manufacturer,
    craft_class,
    try_cast(
        regexp_extract(
            replace(
                COLUMNS('^(cost_in_credits|length_m|cargo_capacity|passengers|crew|hyperdrive_rating|mglt)$'),
                ',',
                ''
            ),
            '^\d{1,18}(\.\d+)?$'
        ) AS DOUBLE
    ),
    try_cast(
        regexp_extract(replace(rtrim(max_atmosphering_speed, 'km'), ',', ''), '^\d{1,18}(\.\d+)?$') AS DOUBLE
    ) AS max_speed,
    try_cast(
        regexp_extract(replace(cost_in_credits, ',', ''), '^\d{1,18}(\.\d+)?$') AS DECIMAL(36, 18)
    ) AS exact_cost,
    coalesce(json_extract(try_cast(COLUMNS(['pilots', 'films']) AS JSON), '$[*]'), [])
FROM raw_craft
