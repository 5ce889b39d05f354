-- needs: typed_cards
SELECT
    card_id,
    md5(code) AS card_key,
    type_code,
    coalesce(
        CASE
            WHEN type_code = 'agenda' THEN 2 * advancement_cost
            WHEN type_code IN ('ice', 'program') THEN 3 * strength
            ELSE 2 * cost
        END,
        0
    ) AS card_power_score,
    ['Low', 'Medium', 'High'][
        least(
            2,
            greatest(
                0,
                cost,
                if(type_code = 'agenda', advancement_cost - 1, 0),
                if(type_code IN ('ice', 'program'), strength, 0)
            ) // 2
        ) + 1
    ] AS power_tier
FROM typed_cards
