-- needs: readable_responses
WITH envelopes AS (
    SELECT
        *,
        CASE
            WHEN api_source = 'saga' AND json_type(doc, '$.result') = 'ARRAY'
                THEN json_extract(doc, '$.result[*]')
            WHEN api_source = 'saga' THEN [json_extract(doc, '$.result')]
            WHEN api_source = 'creatures' THEN [doc]
            WHEN api_source = 'cards' THEN json_extract(doc, '$.data[*]')
        END AS entries
    FROM readable_responses
    WHERE kind = 'data'
),
entries AS (
    SELECT
        api_source,
        endpoint,
        pull_no,
        response_id,
        unnest(entries) AS entry,
        generate_subscripts(entries, 1) AS place
    FROM envelopes
)
SELECT
    api_source,
    endpoint,
    api_source || '_' || endpoint AS table_name,
    pull_no,
    response_id,
    place,
    CASE WHEN api_source = 'saga' THEN json_extract(entry, '$.properties') ELSE entry END AS record,
    CASE api_source
        WHEN 'saga' THEN entry ->> 'uid'
        WHEN 'creatures' THEN entry ->> 'id'
        ELSE coalesce(entry ->> 'id', entry ->> 'code')
    END AS id_text,
    try_cast(regexp_extract(id_text, '^\d{1,18}$') AS BIGINT) AS id
FROM entries
WHERE json_type(record) = 'OBJECT'
