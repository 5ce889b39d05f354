SELECT DISTINCT try_cast(regexp_extract(member, '^\d{1,18}$') AS BIGINT) AS character_id, species_id
FROM (
    SELECT id AS species_id, unnest(json_extract(try_cast(people AS JSON), '$[*]')) ->> '$' AS member
    FROM raw_species
)
