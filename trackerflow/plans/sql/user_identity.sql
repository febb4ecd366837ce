-- with: _stored, _responses, _issues, _users
SELECT self, name, display_name, login, display FROM identity
