-- needs: typed_craft
WITH ships AS (
    SELECT
        *,
        (exact_cost >= 1000)::INT + (exact_cost >= 1000000)::INT + (exact_cost >= 1000000000)::INT AS unit,
        (200 * floor(exact_cost)::HUGEINT + (1000 ^ unit)::BIGINT) // (2 * (1000 ^ unit)::BIGINT) AS hundredths
    FROM typed_craft
    WHERE kind = 'starship'
)
SELECT
    craft_id AS starship_id,
    if(
        craft_class IS NULL,
        50,
        least(
            100,
            50
            + CASE WHEN mglt > 0 THEN least(mglt / 5, 20) WHEN max_speed > 1000 THEN 10 ELSE 0 END
            + CASE
                WHEN hyperdrive_rating = 0 THEN 0
                WHEN hyperdrive_rating <= 1 THEN 20
                WHEN hyperdrive_rating <= 2 THEN 10
                ELSE 0
            END
            + CASE
                WHEN length_m > 1000 AND craft_class IN ('Dreadnought', 'Battlecruiser') THEN 20
                WHEN length_m > 500 THEN 10
                ELSE 0
            END
            + if(cargo_capacity > 1000000, 10, 0)
        )
    ) AS effectiveness_score,
    CASE
        WHEN exact_cost IS NULL THEN 'unknown'
        WHEN unit = 0 THEN format('{:,} credits', round(exact_cost)::BIGINT)
        ELSE format(
            '{:,}.{:02d} {} credits',
            (hundredths // 100)::BIGINT,
            (hundredths % 100)::INT,
            ['thousand', 'million', 'billion'][unit]
        )
    END AS cost_formatted
FROM ships
