-- with: _stored, _responses, _issues, _versions
SELECT issue_no, kind, pos, self, name, title, description, release_date, archived, released FROM versions_
