-- needs: landed_records
SELECT *
FROM landed_records
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY pull_no DESC, response_id, place) = 1
