-- Live issues with their fields, and the body corpus (comments, then descriptions).
issues AS (
  SELECT s.issue_no, s.response_key AS issue_key, json_extract(r.payload, '$.fields') AS f
  FROM states s JOIN responses r ON r.request_key = s.request_key
  WHERE s.status = 'live'
),
edges AS (
  SELECT issue_no, (i - 1)::INTEGER AS pos, json_extract_string(e, '$.type.name') AS kind,
    coalesce(json_extract_string(e, '$.outwardIssue.key'), json_extract_string(e, '$.inwardIssue.key')) AS target_key,
    coalesce(json_type(e, '$.inwardIssue.key') = 'VARCHAR', false) AS reversed,
    CASE json_extract_string(e, '$.type.name') WHEN 'Relates' THEN 'See' WHEN 'Mention' THEN 'See'
      WHEN 'Duplicate' THEN 'Duplicates' WHEN 'Blocks' THEN 'Blocks' WHEN 'Cloners' THEN 'Clones' END AS display
  FROM (SELECT issue_no, unnest(json_extract(f, '$.issuelinks[*]')) AS e,
               generate_subscripts(json_extract(f, '$.issuelinks[*]'), 1) AS i FROM issues)
),
typed_edges AS (
  SELECT *, CASE WHEN starts_with(target_key, 'KX-') THEN '#' || substr(target_key, 4) END AS target_ref
  FROM edges
),
corpus AS (
  SELECT issue_no, 'comment' AS kind, (i - 1)::INTEGER AS pos, json_extract_string(c, '$.body') AS body
  FROM (SELECT issue_no, unnest(json_extract(f, '$.comment.comments[*]')) AS c,
               generate_subscripts(json_extract(f, '$.comment.comments[*]'), 1) AS i FROM issues)
  UNION ALL
  SELECT issue_no, 'description', 0,
    CASE WHEN json_type(f, '$.description') IS NULL THEN ':wastebasket:' ELSE json_extract_string(f, '$.description') END
  FROM issues WHERE coalesce(json_type(f, '$.description'), '') <> 'NULL'
  UNION ALL
  SELECT issue_no, 'description', 0, ':wastebasket:' FROM states WHERE status = 'deleted'
)
