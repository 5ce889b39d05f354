SELECT
    (row_number() OVER (ORDER BY count(*) DESC, homeworld NULLS LAST))::INT AS place,
    homeworld AS column_value,
    count(*) AS occurrences
FROM raw_people
WHERE gender IS NOT NULL
GROUP BY homeworld
QUALIFY place <= 100
