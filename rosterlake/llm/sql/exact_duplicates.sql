SELECT doc_id, first(doc_id) OVER ranking AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER ranking = 1 AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, length(ifnull(text, '')) AS code_points,
        regexp_replace(ifnull(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
WINDOW ranking AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
