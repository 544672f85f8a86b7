SELECT 'bronze_player_data' AS model, 'bronze' AS layer, 'table' AS materialization,
    count(*) AS row_count, count(DISTINCT id) AS players
FROM player_raw
UNION ALL SELECT 'stg_player_data', 'silver', 'view', count(*), count(id) FROM $latest_raw_loads
UNION ALL SELECT 'player_data_incremental', 'silver', 'incremental', count(*), count(id) FROM $latest_raw_loads
UNION ALL SELECT 'dim_players', 'gold', 'table', count(*), count(player_id) FROM $build_player_dimension
UNION ALL SELECT 'player_compliance_exceptions', 'gold', 'table', count(*), count(player_id)
    FROM $build_compliance_exceptions
UNION ALL SELECT 'mart_players_por_ciudad', 'gold', 'table', count(*), NULL FROM $build_city_mart
