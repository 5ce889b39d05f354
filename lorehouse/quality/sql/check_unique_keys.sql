SELECT 'card_code' AS check_name, code AS value_1, NULL AS value_2, count(*) AS occurrences
FROM raw_cards
GROUP BY code
HAVING count(code) > 1
UNION ALL
SELECT 'response_id', response_id::VARCHAR, NULL, count(*)
FROM api_responses
GROUP BY response_id
HAVING count(*) > 1
UNION ALL
SELECT 'pack_slot', pack_code, pack_position, count(*)
FROM raw_cards
GROUP BY pack_code, pack_position
HAVING count(*) > 1
