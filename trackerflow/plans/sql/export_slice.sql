-- with: _stored, _responses
SELECT issue_no, issue_no - 0 AS seq, status FROM numbers
WHERE issue_no > 0 AND issue_no <= (SELECT max(issue_no) FROM issue_snapshot)
