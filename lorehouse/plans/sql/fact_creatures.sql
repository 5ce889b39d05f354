-- needs: typed_creatures
SELECT
    creature_id,
    md5(creature_id::VARCHAR) AS creature_key,
    creature_name,
    primary_type,
    secondary_type,
    md5(coalesce(primary_type, '_surrogate_key_null_')) AS primary_type_key,
    md5(coalesce(secondary_type, '_surrogate_key_null_')) AS secondary_type_key,
    height / 10 AS height_m,
    weight / 10 AS weight_kg,
    base_experience AS base_xp,
    base_stat_hp,
    total_base_stats,
    generation_number,
    is_legendary,
    is_mythical
FROM typed_creatures
