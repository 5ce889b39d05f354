SELECT
    url,
    count_a,
    count_b,
    abs(count_a - count_b) AS diff_count,
    if(count_a >= count_b, greatest(count_a - count_b, 1), 0) AS row_count_delta,
    count_a IS NOT DISTINCT FROM count_b AS same_cardinality
FROM (SELECT url, count(*) AS count_a FROM api_responses WHERE pull_no = 5 GROUP BY url)
FULL JOIN (SELECT url, count(*) AS count_b FROM api_responses WHERE pull_no = 6 GROUP BY url) USING (url)
