SELECT * FROM $build_staging_players
