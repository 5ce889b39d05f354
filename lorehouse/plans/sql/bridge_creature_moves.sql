-- needs: typed_creatures
WITH entries AS (
    SELECT
        creature_id,
        creature_name,
        primary_type,
        secondary_type,
        unnest(moves) AS entry,
        generate_subscripts(moves, 1) AS place
    FROM typed_creatures
),
firsts AS (
    SELECT
        *,
        entry ->> '$.move.name' AS move_name,
        entry ->> '$.move.url' AS url,
        json_extract(entry, '$.version_group_details[*]') AS details,
        details[1] ->> '$.move_learn_method.name' AS learn_method,
        details[1] ->> 'level_learned_at' AS level_text,
        if(
            starts_with(url, 'https://creatures.example/api/'), split_part(rtrim(url, '/'), '/', -1), url
        ) AS link
    FROM entries
    WHERE move_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY creature_id, move_name ORDER BY place) = 1
),
learned AS (
    SELECT
        firsts.*,
        try_cast(m.move_type AS JSON) ->> 'name' AS move_type,
        if(
            len(details) > 0, coalesce(try_cast(regexp_extract(level_text, '^\d{1,18}$') AS BIGINT), 0), NULL
        ) AS level_learned_at
    FROM firsts
    LEFT JOIN raw_moves m ON m.id = try_cast(regexp_extract(link, '^\d{1,18}$') AS BIGINT)
)
SELECT
    creature_id,
    move_name,
    md5(
        concat_ws(
            '-',
            creature_id,
            move_name,
            coalesce(learn_method, '_surrogate_key_null_'),
            coalesce(level_learned_at, 0)
        )
    ) AS creature_move_key,
    learn_method,
    level_learned_at,
    move_type,
    coalesce(move_type IN (primary_type, secondary_type), false) AS has_type_bonus,
    CASE
        WHEN contains(move_name, creature_name) THEN 'Signature'
        WHEN has_type_bonus THEN if(level_learned_at <= 20, 'Early STAB', 'STAB')
        ELSE CASE learn_method WHEN 'machine' THEN 'TM/HM' WHEN 'tutor' THEN 'Tutor' ELSE 'Standard' END
    END AS move_priority
FROM learned
