-- needs: dim_locations
SELECT universe, location_type, count(*) AS location_count
FROM dim_locations
GROUP BY ALL
