-- needs: fact_cards
SELECT
    card_id,
    md5(coalesce(faction_code, '_surrogate_key_null_')) AS faction_key,
    md5(coalesce(pack_code, '_surrogate_key_null_')) AS pack_key,
    md5(
        coalesce(side_code, '_surrogate_key_null_') || '-' || coalesce(type_code, '_surrogate_key_null_')
    ) AS card_type_key,
    cycle_code,
    CASE
        WHEN type_code IN ('event', 'operation') THEN 'One-time'
        WHEN type_code IN ('asset', 'resource', 'hardware', 'program', 'upgrade') THEN 'Permanent'
        WHEN type_code = 'ice' THEN 'Defensive'
        WHEN type_code = 'agenda' THEN 'Objective'
        ELSE 'Other'
    END AS card_timing,
    if(type_code = 'identity', 'High', 'Standard') AS power_level,
    CASE
        WHEN is_staple THEN 'Meta Defining'
        WHEN popularity_score >= 60 THEN 'Staple'
        WHEN popularity_score >= 40 THEN 'Playable'
        ELSE 'Niche'
    END AS popularity_tier,
    CASE
        WHEN card_id IN (SELECT id FROM raw_cards WHERE code IN ('00006', '00012')) THEN 'Auto-include'
        WHEN is_staple THEN 'High Impact'
        WHEN popularity_score >= 50 THEN 'Medium Impact'
        ELSE 'Low Impact'
    END AS deck_impact,
    CASE
        WHEN lower(cycle_code) IN ('baxbel-arc', 'belelm-arc') THEN 'First Rotation'
        WHEN lower(cycle_code) IN ('bruhal-arc', 'cavkov-arc') THEN 'Second Rotation'
        ELSE 'Current'
    END AS rotation,
    if(rotation = 'Current', if(cycle_code IS NULL, 'Unknown', 'Standard'), 'Rotated') AS pool_status
FROM typed_cards
JOIN fact_cards USING (card_id)
JOIN (SELECT id AS card_id, code IN ('00002', '00005', '00006', '00007') AS is_staple FROM raw_cards) USING (card_id)
LEFT JOIN linked_packs USING (pack_code)
