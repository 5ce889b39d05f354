-- needs: landed_records
WITH named AS (
    SELECT
        *,
        CASE
            WHEN api_source <> 'cards' OR count(id) OVER pull > 0 THEN id::VARCHAR
            WHEN count(record ->> 'code') OVER pull > 0 THEN record ->> 'code'
            ELSE (row_number() OVER (pull ORDER BY response_id, place) - 1)::VARCHAR
        END AS record_id,
        if(table_name = 'saga_films', ['characters', 'planets', 'starships', 'vehicles', 'species'], []) AS id_lists,
        CASE api_source
            WHEN 'saga' THEN '(?s)^https://saga\.example/api/(?:.*/)?([^/]+)$'
            WHEN 'creatures' THEN '(?s)^https://creatures\.example/api/(?:.*/)?([^/]+)/*$'
            ELSE '^()$'
        END AS link
    FROM landed_records
    WINDOW pull AS (PARTITION BY table_name, pull_no)
),
standing AS (
    FROM named
    WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, pull_no, record_id ORDER BY response_id, place) = 1
),
pull_columns AS (
    SELECT DISTINCT table_name, pull_no, unnest(json_keys(record) || id_lists) AS column_name
    FROM standing
),
cells AS (
    SELECT *, json_extract(record, '/' || column_name) AS cell, coalesce(json_extract(cell, '$[*]'), []) AS elements
    FROM standing
    JOIN pull_columns USING (table_name, pull_no)
    WHERE column_name <> 'id'
    QUALIFY row_number() OVER (PARTITION BY table_name, record_id, column_name ORDER BY pull_no DESC) = 1
)
SELECT
    table_name,
    record_id,
    column_name,
    CASE
        WHEN list_contains(id_lists, column_name)
            THEN to_json([regexp_replace(e ->> '$', link, '\1') FOR e IN elements IF json_type(e) = 'VARCHAR'])::VARCHAR
        WHEN api_source = 'saga' AND column_name = 'url' THEN cell ->> '$'
        WHEN json_type(cell) = 'VARCHAR' THEN regexp_replace(cell ->> '$', link, '\1')
        WHEN json_type(cell) = 'ARRAY' THEN to_json(
            [if(json_type(e) = 'VARCHAR', to_json(regexp_replace(e ->> '$', link, '\1')), e) FOR e IN elements]
        )::VARCHAR
        ELSE cell ->> '$'
    END AS stored_value
FROM cells
WHERE stored_value IS NOT NULL
