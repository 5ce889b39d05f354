-- needs: typed_craft
SELECT
    craft_id,
    nullif(craft_name, '') AS craft_name,
    nullif(t.model, '') AS craft_model,
    nullif(t.manufacturer, '') AS craft_manufacturer,
    if(consumables IN ('', 'none', 'unknown'), NULL, consumables) AS craft_consumables,
    lower(
        coalesce(t.manufacturer, '')
    ).regexp_replace('[ -]+', '_', 'g').regexp_replace(
        '[^a-z0-9_]', '', 'g'
    ) .regexp_replace('^(\d)', '_\1') AS manufacturer_slug,
    try_cast(regexp_extract(regexp_replace(r.crew, '\D', '', 'g'), '^\d{1,18}$') AS BIGINT) AS crew_digits,
    coalesce(t.passengers, 0) + coalesce(t.crew, 0) AS seats,
    coalesce(t.passengers, 0) - coalesce(t.crew, 0) AS spare_seats,
    t.cost_in_credits / nullif(t.passengers, 0) AS cost_per_passenger
FROM typed_craft t
JOIN raw_craft r ON id = craft_id
