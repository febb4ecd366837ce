-- with: _stored, _responses, _issues, _users, _comments
, roles AS (
  SELECT self, count(*) FILTER (WHERE role = 'reporter') AS n_reported,
    count(*) FILTER (WHERE role = 'creator') AS n_created, count(*) FILTER (WHERE role = 'assignee') AS n_assigned,
    count(*) FILTER (WHERE role = 'comment_author') AS n_comments
  FROM user_rows_ GROUP BY self
), written AS (
  SELECT author_self AS self, min(created) AS first_at, max(created) AS last_at FROM comment_times GROUP BY 1
), edits AS (
  SELECT editor_self AS self, count(*) AS n_edits FROM comment_times WHERE created <> updated GROUP BY 1
)
SELECT r.self, r.n_reported, r.n_created, r.n_assigned, r.n_comments, coalesce(e.n_edits, 0) AS n_edits,
  w.first_at, w.last_at
FROM roles r LEFT JOIN written w ON w.self = r.self LEFT JOIN edits e ON e.self = r.self
