WITH named AS (
    SELECT
        *,
        regexp_extract(file_path, '(?s)^.*/') AS directory_path,
        regexp_extract(file_path, '[^/]*$') AS file_name,
        coalesce(description, '') <> '' AS is_described,
        if(resource_type = 'test', depends_on[-1], NULL) AS subject_id,
        MAP {
            'base_': 'base',
            'stg_': 'staging',
            'int_': 'intermediate',
            'fct_': 'marts',
            'dim_': 'marts',
            'rpt_': 'other'
        } [regexp_extract(name, '^[a-z]+_')] AS by_prefix,
        (
            SELECT arg_max(folder, nullif(strpos(file_path, '/' || folder || '/'), 0))
            FROM unnest(['base', 'staging', 'intermediate', 'marts']) AS folders(folder)
        ) AS by_folder
    FROM lineage_nodes
    WHERE is_enabled IS NOT false
)
SELECT
    *,
    if(resource_type = 'model', by_prefix, NULL) AS prefix_layer,
    if(resource_type = 'model', by_folder, NULL) AS folder_layer,
    if(resource_type = 'model', coalesce(by_prefix, by_folder, 'other'), NULL) AS layer
FROM named
