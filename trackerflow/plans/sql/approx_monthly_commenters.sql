-- with: _stored, _responses, _issues, _comments
SELECT date_trunc('month', created)::DATE AS month, count(*) AS n_comments, count(DISTINCT author_self) AS n_authors
FROM comment_times GROUP BY 1
