-- with: _stored, _responses
SELECT issue_no, request_key, status, is_moved FROM numbers
