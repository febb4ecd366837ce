-- with: _stored, _responses, _outcomes
SELECT n.issue_no, coalesce(o.outcome, 'not_sent') AS outcome, o.decided_attempt, o.import_id,
  coalesce(o.n_rows, 0) AS n_rows
FROM numbers n LEFT JOIN outcome o ON o.issue_no = n.issue_no
WHERE n.status IN ('live', 'deleted')
