-- needs: typed_cards
SELECT
    subtype_name,
    md5(subtype_name) AS subtype_key,
    count(card_id) AS card_count,
    count(*) FILTER (c.side_code = 'corp') AS corp_count,
    count(*) FILTER (c.side_code = 'runner') AS runner_count
FROM (
    SELECT DISTINCT card_id, side_code, unnest(string_split(keywords, ' - ')) AS subtype_name
    FROM typed_cards
) c
WHERE subtype_name <> ''
GROUP BY subtype_name
