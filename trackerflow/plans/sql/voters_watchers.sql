-- with: _stored, _responses, _issues, _side
, wanted AS (
  SELECT issue_no, 'voter' AS kind, json_extract_string(f, '$.votes.self') AS url FROM issues
  WHERE json_type(f, '$.votes.votes') IN ('BIGINT', 'UBIGINT') AND json_extract(f, '$.votes.votes')::BIGINT <> 0
  UNION ALL
  SELECT issue_no, 'watcher', json_extract_string(f, '$.watches.self') FROM issues
  WHERE json_type(f, '$.watches.watchCount') IN ('BIGINT', 'UBIGINT')
    AND json_extract(f, '$.watches.watchCount')::BIGINT <> 0
), resolved AS (
  SELECT w.issue_no, w.kind, CASE WHEN w.kind = 'voter' THEN l.voters ELSE l.watchers END AS users
  FROM wanted w JOIN first_lists l ON l.url = w.url
)
SELECT issue_no, kind, (i - 1)::INTEGER AS pos, json_extract_string(u, '$.self') AS self,
  json_extract_string(u, '$.name') AS name, json_extract_string(u, '$.displayName') AS display_name
FROM (SELECT issue_no, kind, unnest(users) AS u, generate_subscripts(users, 1) AS i FROM resolved WHERE len(users) > 0)
