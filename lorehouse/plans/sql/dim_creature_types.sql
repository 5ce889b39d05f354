-- needs: typed_creatures, linked_lookups
WITH attackers AS (
    FROM linked_lookups
    WHERE endpoint = 'creature_types'
),
used AS (
    SELECT primary_type AS type_name, count(*) AS num_primary
    FROM typed_creatures
    WHERE primary_type IS NOT NULL
    GROUP BY ALL
),
described AS (
    SELECT
        *,
        (SELECT count(*) FROM typed_creatures WHERE secondary_type = type_name) AS num_secondary,
        list_sort(ARRAY(SELECT code FROM attackers WHERE list_contains(doubled, type_name))) AS weaknesses,
        list_sort(ARRAY(SELECT code FROM attackers WHERE list_contains(halved, type_name))) AS resistances,
        list_sort(ARRAY(SELECT code FROM attackers WHERE list_contains(spared, type_name))) AS immunities,
        coalesce(
            (SELECT list_sort(list_distinct(doubled)) FROM attackers WHERE code = type_name), []
        ) AS super_effective
    FROM used
)
SELECT
    type_name,
    md5(type_name) AS type_key,
    row_number() OVER (ORDER BY type_name) AS type_id,
    num_primary,
    num_secondary,
    num_primary + num_secondary AS total_usage,
    weaknesses,
    resistances,
    immunities,
    super_effective,
    5 * len(resistances)
        + 10 * len(immunities)
        - 5 * len(weaknesses)
        + 3 * len(super_effective) AS composite_score
FROM described
