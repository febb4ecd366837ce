-- with: _stored, _responses, _issues, _users, _side
, member_lists AS (
  SELECT d.self, l.groups FROM users_ d JOIN first_lists l ON l.url = d.self || '&expand=groups'
  WHERE l.groups IS NOT NULL AND len(l.groups) > 0
)
SELECT self, pos, group_name FROM (
  SELECT self, (i - 1)::INTEGER AS pos, json_extract_string(g, '$.name') AS group_name, json_type(g, '$.name') AS t
  FROM (SELECT self, unnest(groups) AS g, generate_subscripts(groups, 1) AS i FROM member_lists)
) WHERE t = 'VARCHAR'
