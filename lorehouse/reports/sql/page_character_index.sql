-- needs: dim_characters
SELECT (row_number() OVER (ORDER BY universe, character_name NULLS LAST, character_source_id))::INT AS place, *
FROM (SELECT DISTINCT universe, character_name, character_source_id FROM dim_characters)
QUALIFY place <= 50
