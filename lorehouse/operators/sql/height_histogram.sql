-- needs: stage_people
SELECT
    CASE WHEN height < 50 THEN 0 WHEN height >= 250 THEN 9 ELSE height // 25 - 1 END::INT AS bucket_no,
    count(*) AS people_count,
    min(height) AS min_height,
    max(height) AS max_height
FROM stage_people
GROUP BY ALL
