-- needs: fact_starships
SELECT
    if(grouping(manufacturer) = 1, 'class', 'manufacturer') AS group_kind,
    coalesce(starship_class, manufacturer) AS group_value,
    count(*) AS ship_count,
    avg(length_m) AS avg_length,
    avg(cost_credits) AS avg_cost,
    avg(film_count) AS avg_film_appearances
FROM fact_starships
GROUP BY GROUPING SETS (starship_class, manufacturer)
