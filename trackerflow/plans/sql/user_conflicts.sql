-- with: _stored, _responses, _issues, _users
, variants AS (
  SELECT self, count(DISTINCT (name, display_name, email)) AS n_variants, count(*) AS n_occurrences
  FROM user_rows_ GROUP BY self
)
SELECT v.self, v.n_variants, v.n_occurrences, d.name, d.display_name, d.email
FROM variants v JOIN users_ d ON d.self = v.self WHERE v.n_variants > 1
