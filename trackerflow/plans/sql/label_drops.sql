-- with: _stored, _responses, _labels
, tagged AS (
  SELECT issue_no, 'type' AS source, type_label AS c FROM candidates WHERE type_label IS NOT NULL
  UNION ALL SELECT issue_no, 'priority', priority_label FROM candidates WHERE priority_label IS NOT NULL
  UNION ALL SELECT issue_no, 'resolution', resolution_label FROM candidates WHERE resolution_label IS NOT NULL
  UNION ALL SELECT issue_no, 'component', unnest(component_labels) FROM candidates
  UNION ALL SELECT issue_no, 'fix_version', unnest(fix_version_labels) FROM candidates
  UNION ALL SELECT issue_no, 'label', unnest(own_labels) FROM candidates
  UNION ALL SELECT issue_no, 'environment', unnest(env_words) FROM candidates
), rewritten AS (
  SELECT t.issue_no, t.source, coalesce(r.rewrite[t.c], t.c) AS candidate, r.allowed FROM tagged t, rules r
)
SELECT candidate, source, count(*) AS n_occurrences, count(DISTINCT issue_no) AS n_issues
FROM rewritten WHERE NOT list_contains(allowed, candidate) GROUP BY candidate, source
