-- The notices that announce a loadable file, each once.
SELECT DISTINCT notice_id, object_key, event_time FROM file_notices
WHERE event_name LIKE 'ObjectCreated:%' AND object_key LIKE 'landing/players/%.csv'
