-- needs: dim_locations
SELECT l.*, gravity, rotation_period, orbital_period, surface_water
FROM dim_locations l
LEFT JOIN typed_planets ON source_id = 'pl_' || planet_id
