-- needs: latest_people
SELECT
    s.id,
    s.name,
    s.height,
    s.mass,
    s.gender,
    s.homeworld,
    CASE
        WHEN t.id IS NULL THEN 'inserted'
        WHEN [
            s.name, s.height, s.mass, s.gender, s.homeworld
        ] IS DISTINCT FROM [t.name, t.height, t.mass, t.gender, t.homeworld]
            THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM latest_people s
LEFT JOIN raw_people t ON s.id = t.id
UNION ALL
SELECT id, name, height, mass, gender, homeworld, 'kept'
FROM raw_people
ANTI JOIN latest_people USING (id)
