SELECT
    id AS card_id,
    md5(id || '-' || coalesce(code, '_surrogate_key_null_')) AS row_key,
    md5(
        array_to_string(
            [coalesce(part, '_surrogate_key_null_') FOR part IN [faction_code, type_code, keywords]], '-'
        )
    ) AS variant_key,
    md5(concat(faction_code, '-', type_code, '-', keywords)) AS legacy_variant_key
FROM raw_cards
