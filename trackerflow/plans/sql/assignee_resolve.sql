-- with: _stored, _responses, _issues, _users
, assigned AS (
  SELECT i.issue_no, a.self FROM issues i LEFT JOIN user_rows_ a ON a.issue_no = i.issue_no AND a.role = 'assignee'
), resolved AS (
  SELECT s.issue_no, s.self, d.login, d.display,
    CASE WHEN d.login IN (SELECT login FROM team_members) THEN d.login END AS assignee
  FROM assigned s LEFT JOIN identity d ON d.self = s.self
)
SELECT issue_no, assignee,
  CASE WHEN self IS NOT NULL AND assignee IS NULL THEN 'Assignee: ' || display END AS fallback_line
FROM resolved
