-- needs: dim_locations
SELECT
    (row_number() OVER (ORDER BY population DESC, source_id))::INT AS place,
    source_id,
    universe,
    location_name,
    location_type,
    population AS population_count
FROM dim_locations
WHERE population IS NOT NULL
QUALIFY place <= 15
