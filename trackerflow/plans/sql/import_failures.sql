-- with: _stored, _responses, _outcomes
, failed AS (
  SELECT n.issue_no, o.decided_attempt FROM numbers n JOIN outcome o ON o.issue_no = n.issue_no
  WHERE n.status IN ('live', 'deleted') AND o.outcome = 'failed'
), deciding AS (
  SELECT f.issue_no, first(l.payload ORDER BY l.attempt, l.logged_at, l.payload) AS payload,
    first(l.j ORDER BY l.attempt, l.logged_at, l.payload) AS j
  FROM failed f JOIN log_read l ON l.issue_no = f.issue_no AND l.attempt = f.decided_attempt
    AND (f.decided_attempt <> 0 OR NOT l.readable OR l.status IN ('imported', 'failed'))
    AND (NOT l.readable OR l.status IN ('imported', 'failed') OR f.decided_attempt = 0)
  GROUP BY f.issue_no
), errs AS (
  SELECT issue_no, payload, CASE WHEN json_type(j, '$.errors') = 'ARRAY' THEN json_extract(j, '$.errors[*]') END AS es
  FROM deciding
)
SELECT issue_no, (i - 1)::INTEGER AS pos,
  json_extract_string(e, '$.resource') AS resource, json_extract_string(e, '$.field') AS field,
  json_extract_string(e, '$.code') AS code, json_extract_string(e, '$.location') AS location,
  NULL::VARCHAR AS raw
FROM (SELECT issue_no, unnest(es) AS e, generate_subscripts(es, 1) AS i FROM errs WHERE len(es) > 0)
UNION ALL
SELECT issue_no, 0, NULL, NULL, NULL, NULL, substr(payload, 1, 200) FROM errs WHERE coalesce(len(es), 0) = 0
