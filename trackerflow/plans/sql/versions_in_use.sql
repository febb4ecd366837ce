-- with: _stored, _responses, _issues, _versions
SELECT seq, name, title, description, release_date, archived, released, first_self FROM in_use_seq
