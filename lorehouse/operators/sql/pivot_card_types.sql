SELECT
    pack_code,
    count(*) FILTER (type_code = 'agenda') AS n_agenda,
    count(*) FILTER (type_code = 'asset') AS n_asset,
    count(*) FILTER (type_code = 'event') AS n_event,
    count(*) FILTER (type_code = 'hardware') AS n_hardware,
    count(*) FILTER (type_code = 'ice') AS n_ice,
    count(*) FILTER (type_code = 'identity') AS n_identity,
    count(*) FILTER (type_code = 'operation') AS n_operation,
    count(*) FILTER (type_code = 'program') AS n_program,
    count(*) FILTER (type_code = 'resource') AS n_resource,
    count(*) FILTER (type_code = 'upgrade') AS n_upgrade
FROM raw_cards
GROUP BY pack_code
