-- with: _stored, _responses, _issues, _users
SELECT self, name, display_name, email, first_issue_no, n_occurrences FROM users_
