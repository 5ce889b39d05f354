-- needs: listed_pilots, film_links
SELECT
    c.entity_id AS people_id,
    s.entity_id AS starship_id,
    count(*) AS shared_film_count,
    min(c.release_date) AS first_release,
    pilot_id IS NOT NULL AS is_listed_pilot
FROM film_links c
JOIN film_links s USING (film_id)
LEFT JOIN listed_pilots ON pilot_id = c.entity_id AND craft_id = s.entity_id
WHERE c.link_type = 'character' AND s.link_type = 'starship'
GROUP BY ALL
