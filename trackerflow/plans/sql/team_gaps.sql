-- with: _stored, _responses, _issues, _users
SELECT d.login, count(*) AS n_issues, list_sort(list_distinct(list(d.name))) AS names
FROM user_rows_ a JOIN identity d ON d.self = a.self
WHERE a.role = 'assignee' AND d.login IS NOT NULL AND d.login NOT IN (SELECT login FROM team_members)
GROUP BY d.login
