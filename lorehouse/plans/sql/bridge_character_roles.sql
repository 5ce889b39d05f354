-- needs: character_labels, dim_films
SELECT
    people_id AS character_id,
    film_id,
    film_saga,
    if(part = 'Minor' AND birth_year IS NOT NULL, 'Notable', part) AS character_role,
    CASE part
        WHEN 'Protagonist/Antagonist' THEN 'Key'
        WHEN 'Major' THEN 'Major'
        ELSE 'Supporting'
    END || ' Character' AS narrative_role,
    CASE part
        WHEN 'Protagonist/Antagonist' THEN 'Crucial'
        WHEN 'Major' THEN 'Significant'
        WHEN 'Supporting' THEN 'Important'
        ELSE 'Background'
    END AS film_significance,
    alignment,
    gift <> 'None' AS is_gifted
FROM film_links
JOIN dim_films USING (film_id)
JOIN character_labels ON people_id = entity_id
JOIN raw_people ON id = entity_id
WHERE link_type = 'character'
