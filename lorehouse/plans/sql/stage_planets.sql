-- needs: typed_planets
SELECT
    planet_id,
    planet_name,
    surface_water,
    rotation_period,
    orbital_period,
    diameter,
    population,
    terrain LIKE '%temperate%' AS is_temperate,
    regexp_matches(terrain, 'forest|jungle|grassland') AS has_vegetation,
    terrain LIKE '%desert%' AS is_desert_world,
    regexp_matches(terrain, 'ocean|lake') OR surface_water = 100 AS is_water_world
FROM typed_planets
