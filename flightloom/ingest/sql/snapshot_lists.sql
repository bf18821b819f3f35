-- Every snapshot; `states` holds the elements of a good response's list.
SELECT *, CASE WHEN http_status < 400 AND json_type(doc, 'states') = 'ARRAY' THEN doc -> '$.states[*]' END AS states
FROM (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM api_snapshots
)
