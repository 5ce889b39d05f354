SELECT
    id AS people_id,
    CASE
        WHEN id IN (1, 4, 11) THEN 'Protagonist/Antagonist'
        WHEN id IN (2, 3, 5, 10, 13) THEN 'Major'
        WHEN id BETWEEN 6 AND 16 OR name ILIKE '%the elder%' THEN 'Supporting'
        ELSE 'Minor'
    END AS part,
    CASE
        WHEN id IN (4, 12, 15, 16) THEN 'Villain'
        WHEN id IN (1, 2, 3, 5, 10, 13, 14) THEN 'Hero'
        WHEN id IN (9, 11) THEN 'Ambiguous'
        ELSE 'Neutral'
    END AS alignment,
    CASE
        WHEN id IN (1, 5, 13, 14) THEN 'Free Worlds'
        WHEN id IN (4, 12) THEN 'Dominion'
        WHEN id IN (15, 16) THEN 'Independent'
        ELSE 'Other'
    END AS affiliation,
    CASE
        WHEN id = 4 THEN 'Dark'
        WHEN id IN (1, 5, 10) THEN 'Light'
        WHEN id = 11 THEN 'Both'
        ELSE 'None'
    END AS gift
FROM raw_people
