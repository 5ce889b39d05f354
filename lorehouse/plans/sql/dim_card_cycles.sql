-- needs: linked_packs, typed_cards
SELECT
    cycle_code,
    count(DISTINCT pack_code) AS pack_count,
    count(card_id) AS card_count,
    count(*) FILTER (c.side_code = 'corp') AS corp_count,
    count(*) FILTER (c.side_code = 'runner') AS runner_count,
    min(release_date) AS first_release,
    max(release_date) AS latest_release
FROM linked_packs
LEFT JOIN typed_cards c USING (pack_code)
WHERE pack_code IS NOT NULL AND cycle_code IS NOT NULL
GROUP BY cycle_code
