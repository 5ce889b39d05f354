-- needs: stage_packs, typed_cards
WITH packs AS (
    FROM stage_packs
    WHERE pack_code IS NOT NULL
    QUALIFY pack_id = min(pack_id) OVER (PARTITION BY pack_code)
)
SELECT
    pack_code,
    md5(pack_code) AS pack_key,
    pack_name,
    cycle_code,
    cycle_position,
    release_date,
    pack_size,
    count(card_id) AS card_count,
    count(*) FILTER (c.side_code = 'corp') AS corp_count,
    count(*) FILTER (c.side_code = 'runner') AS runner_count,
    pack_code = 'core' AS is_core
FROM packs
LEFT JOIN typed_cards c USING (pack_code)
GROUP BY ALL
