-- with: _stored, _responses
SELECT s.request_key, s.issue_no, s.state, count(r.reason) AS n_reasons,
  CASE WHEN s.status = 'live' THEN 'decoded' WHEN s.state = 'deleted' THEN 'tombstone' ELSE 'quarantined' END
    AS disposition,
  min(r.field || ':' || r.reason ORDER BY r.field, r.reason) AS first_reason
FROM states s LEFT JOIN rejects r ON r.request_key = s.request_key
GROUP BY s.request_key, s.issue_no, s.state, s.status
