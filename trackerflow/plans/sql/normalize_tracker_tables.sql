-- with: _stored, _responses, _issues, _users, _versions, _comments
SELECT 'issues' AS table_name, count(*) AS n_rows FROM issues
UNION ALL SELECT 'users', count(*) FROM users_
UNION ALL SELECT 'versions', count(*) FROM version_dim_
UNION ALL SELECT 'comments', count(*) FROM comment_times
UNION ALL SELECT 'attachments', coalesce(sum(coalesce(json_array_length(f, '$.attachment'), 0)), 0)::BIGINT FROM issues
UNION ALL SELECT 'links', count(*) FROM edges
UNION ALL SELECT 'rejects', count(*) FROM rejects
UNION ALL SELECT 'gaps', count(*) FROM numbers
