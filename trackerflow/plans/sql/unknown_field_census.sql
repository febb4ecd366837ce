-- with: _stored, _responses
SELECT field, count(DISTINCT issue_no) AS n_issues, min(issue_no) AS first_issue_no
FROM rejects WHERE reason = 'unknown_field' GROUP BY field
