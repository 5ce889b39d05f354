-- needs: fact_starships
SELECT
    (row_number() OVER (ORDER BY film_count DESC, length_m DESC NULLS FIRST, starship_id))::INT AS place,
    starship_id,
    starship_name,
    manufacturer,
    starship_class,
    length_m,
    cost_credits,
    film_count
FROM fact_starships
QUALIFY place <= 20
