-- needs: dim_characters, dim_locations
SELECT
    universe,
    (SELECT count(*) FROM dim_characters c WHERE c.universe = u.universe) AS characters,
    (SELECT count(*) FROM dim_locations l WHERE l.universe = u.universe) AS locations,
    (
        SELECT count(*)
        FROM (SELECT universe FROM dim_characters UNION ALL SELECT universe FROM dim_locations) e
        WHERE e.universe = u.universe
    ) AS total_entities
FROM unnest(['saga', 'creatures', 'cards']) u(universe)
