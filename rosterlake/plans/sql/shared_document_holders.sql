SELECT document, player_id, regulatory_status, players, open_players
FROM $player_identities JOIN $shared_identity_documents USING (document)
