-- needs: dim_characters
SELECT universe, length(character_name)::INT AS name_length, count(*) AS character_count
FROM dim_characters
GROUP BY ALL
