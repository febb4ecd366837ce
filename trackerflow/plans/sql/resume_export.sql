-- with: _stored, _responses, _outcomes
, reconciled AS (
  SELECT n.issue_no, coalesce(o.outcome, 'not_sent') AS outcome
  FROM numbers n LEFT JOIN outcome o ON o.issue_no = n.issue_no
  WHERE n.status IN ('live', 'deleted')
), point AS (
  SELECT min(issue_no) FILTER (WHERE outcome <> 'imported') AS resume_from,
         min(issue_no) FILTER (WHERE outcome IN ('failed', 'timed_out')) AS failed_at
  FROM reconciled
)
SELECT resume_from, resume_from - 1 AS from_pos,
  (SELECT count(*) FROM reconciled WHERE resume_from IS NULL OR issue_no < resume_from) AS n_done,
  coalesce((SELECT max(issue_no) FROM issue_snapshot) - resume_from + 1, 0) AS n_left,
  failed_at
FROM point
