-- needs: typed_cards, linked_packs
WITH rated AS (
    SELECT
        *,
        CASE
            WHEN type_code IN ('ice', 'program', 'hardware')
                THEN (200 * strength::HUGEINT + cost) // nullif(2 * cost, 0)
            WHEN type_code = 'agenda'
                THEN (200 * agenda_points::HUGEINT + advancement_cost) // nullif(2 * advancement_cost, 0)
        END AS hundredths
    FROM typed_cards
    LEFT JOIN linked_packs USING (pack_code)
)
SELECT
    card_id,
    md5(code) AS card_key,
    release_date,
    hundredths / 100 AS cost_efficiency,
    (
        200 * coalesce(agenda_points, strength)::HUGEINT + faction_cost
    ) // nullif(2 * faction_cost, 0) / 100 AS influence_efficiency,
    length(card_text) AS text_length,
    if(keywords <> '', len(string_split(keywords, ' - ')), 0) AS keyword_count,
    CASE
        WHEN faction_code IS NULL THEN 30
        WHEN pack_code = 'core' THEN 70
        WHEN release_date IS NULL THEN 20
        WHEN release_date < '2015-01-01' THEN 65
        WHEN release_date < '2017-01-01' THEN 50
        ELSE 40
    END AS popularity_score,
    (
        (6 * popularity_score + 2 * coalesce(hundredths, 0) + 5) // 10 + if(type_code = 'identity', 30, 0)
    )::BIGINT AS card_value_index
FROM rated
