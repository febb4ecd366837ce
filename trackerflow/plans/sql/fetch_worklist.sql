-- with: _stored, _responses
SELECT issue_no, request_key, reason,
  'https://tracker.example.test/rest/api/latest/issue/' || request_key || '?expand=changelog' AS url
FROM numbers WHERE status = 'unresolved'
