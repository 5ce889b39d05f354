-- needs: typed_craft
SELECT DISTINCT craft_id, kind, craft_class, try_cast(regexp_extract(pilot, '^\d{1,18}$') AS BIGINT) AS pilot_id
FROM (SELECT *, unnest(pilots) ->> '$' AS pilot FROM typed_craft)
