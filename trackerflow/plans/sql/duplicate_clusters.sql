-- with recursive: _stored, _responses, _issues
, live AS (SELECT issue_no FROM numbers WHERE status = 'live'),
pairs AS (
  SELECT e.issue_no AS a, substr(e.target_key, 4)::BIGINT AS b FROM edges e
  WHERE e.kind = 'Duplicate' AND regexp_full_match(e.target_key, 'KX-[0-9]+')
    AND substr(e.target_key, 4)::BIGINT <> e.issue_no
    AND substr(e.target_key, 4)::BIGINT IN (SELECT issue_no FROM live)
),
links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reach(node, label) AS (
  SELECT a, a FROM links
  UNION
  SELECT l.b, r.label FROM reach r JOIN links l ON l.a = r.node
),
labels AS (SELECT node, min(label) AS cluster_id FROM reach GROUP BY node)
SELECT node AS issue_no, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM labels
