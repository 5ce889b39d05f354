SELECT
    page_id,
    split_part(split_part(replace(bare, 'android-app://', ''), '/', 1), '?', 1) AS url_host,
    split_part(bare[strpos(bare || '/', '/') + 1:], '?', 1) AS url_path,
    nullif(split_part(url[nullif(strpos(url, 'utm_source='), 0) + 11:], '&', 1), '') AS utm_source,
    nullif(split_part(url[nullif(strpos(url, 'page='), 0) + 5:], '&', 1), '') AS page_parameter
FROM (SELECT page_id, url, replace(replace(url, 'http://', ''), 'https://', '') AS bare FROM pages)
