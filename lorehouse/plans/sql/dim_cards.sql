-- needs: typed_cards, linked_lookups
SELECT
    card_id,
    c.code AS card_code,
    title AS card_name,
    type_code,
    t.name AS type_name,
    faction_code,
    f.name AS faction_name,
    c.side_code,
    pack_code,
    cost,
    faction_cost AS influence_cost,
    uniqueness AS is_unique_card
FROM typed_cards c
LEFT JOIN linked_lookups t ON t.endpoint = 'card_types' AND t.code = type_code
LEFT JOIN linked_lookups f ON f.endpoint = 'factions' AND f.code = faction_code
