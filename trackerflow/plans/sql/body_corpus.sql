-- with: _stored, _responses, _issues
SELECT issue_no, kind, pos, body FROM corpus
