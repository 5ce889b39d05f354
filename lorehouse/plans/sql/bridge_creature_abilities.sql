-- needs: ability_entries
SELECT
    creature_id,
    ability_name,
    md5(creature_id || '-' || ability_name) AS creature_ability_key,
    is_hidden,
    slot_number,
    generation_number,
    CASE
        WHEN is_hidden THEN if(generation_number >= 5, 4, 3.5)
        WHEN NOT is_hidden AND (is_legendary OR is_mythical) THEN 4.5
        ELSE 3
    END::DOUBLE AS ability_synergy,
    if(is_hidden, if(generation_number >= 6, 'Modern Hidden', 'Hidden'), 'Standard')
        || ' Ability' AS ability_class
FROM ability_entries
JOIN typed_creatures USING (creature_id)
QUALIFY row_number() OVER (PARTITION BY creature_id, ability_name ORDER BY place) = 1
