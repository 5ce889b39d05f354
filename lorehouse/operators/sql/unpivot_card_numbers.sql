SELECT id AS card_id, field_name, type_code, field_value
FROM raw_cards UNPIVOT INCLUDE NULLS (
    field_value
    FOR field_name IN (
        cost, strength, advancement_cost, agenda_points, memory_cost, trash_cost, faction_cost, pack_position,
        quantity, deck_limit, minimum_deck_size, influence_limit, base_link
    )
)
