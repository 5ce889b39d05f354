-- needs: fact_creatures, bridge_creature_abilities
SELECT
    creature_id,
    ability_name,
    is_hidden,
    slot_number,
    creature_key,
    creature_name,
    height_m,
    weight_kg,
    base_xp AS base_experience,
    primary_type,
    secondary_type,
    total_base_stats,
    base_stat_hp
FROM fact_creatures
LEFT JOIN bridge_creature_abilities USING (creature_id)
