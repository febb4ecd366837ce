-- with: _stored, _responses, _issues, _users
SELECT issue_no, self, name, display_name, email FROM user_rows_ WHERE role = 'assignee'
