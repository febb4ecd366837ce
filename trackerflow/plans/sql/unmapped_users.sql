-- with: _stored, _responses, _issues, _users
, counts AS (
  SELECT self, count(*) FILTER (WHERE role = 'reporter') AS n_reported,
    count(*) FILTER (WHERE role = 'comment_author') AS n_comments,
    count(*) FILTER (WHERE role = 'assignee') AS n_assigned, count(*) AS n_occurrences
  FROM user_rows_ GROUP BY self
)
SELECT d.self, d.name, d.display_name, c.n_reported, c.n_comments, c.n_assigned, c.n_occurrences,
  (row_number() OVER (ORDER BY c.n_occurrences DESC, d.self))::INTEGER AS rank
FROM identity d JOIN counts c ON c.self = d.self WHERE d.login IS NULL
