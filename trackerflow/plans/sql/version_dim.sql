-- with: _stored, _responses, _issues, _versions
SELECT self, name, title, description, release_date, archived, released, n_issues FROM version_dim_
