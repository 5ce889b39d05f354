-- needs: typed_cards, linked_lookups, linked_packs
SELECT
    f.code AS faction_code,
    md5(f.code) AS faction_key,
    count(card_id) AS num_cards,
    count(*) FILTER (type_code = 'identity') AS num_identities,
    count(*) FILTER (type_code = 'ice') AS num_ice,
    count(*) FILTER (type_code = 'agenda') AS num_agendas,
    count(*) FILTER (type_code IN ('event', 'operation')) AS num_events_operations,
    count(*) FILTER (type_code = 'program' AND card_text ILIKE '%icebreaker%') AS num_icebreakers,
    count(*) FILTER (
        regexp_matches(card_text, '(?is)(gain|take).*credit|credit for each')
    ) AS num_economy_cards,
    min(release_date) AS first_release,
    max(release_date) AS latest_release,
    CASE
        WHEN num_cards <= 20 THEN 'Mini'
        WHEN num_cards <= 70 THEN 'Minor'
        WHEN num_cards <= 120 THEN 'Standard'
        ELSE 'Major'
    END AS faction_tier,
    coalesce(
        ['Weak', 'Weak', 'Moderate', 'Good', 'Strong'][
            if(num_cards > 0, least(20 * num_economy_cards // num_cards, 4) + 1, NULL)
        ]
            || ' Economy',
        'Unknown'
    ) AS economy_strength
FROM linked_lookups f
LEFT JOIN typed_cards c ON c.faction_code = f.code
LEFT JOIN linked_packs USING (pack_code)
WHERE endpoint = 'factions'
GROUP BY f.code
