-- needs: linked_lookups, typed_cards
SELECT
    t.code AS type_code,
    t.name AS type_name,
    t.side_code,
    count(card_id) AS card_count,
    count(*) FILTER (c.side_code = 'corp') AS corp_count,
    count(*) FILTER (c.side_code = 'runner') AS runner_count
FROM linked_lookups t
LEFT JOIN typed_cards c ON c.type_code = t.code
WHERE endpoint = 'card_types'
GROUP BY ALL
