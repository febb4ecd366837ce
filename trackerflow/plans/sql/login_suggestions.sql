-- with: _stored, _responses, _issues, _users
, texts AS (
  SELECT self, name, unnest([split_part(name, '@', 1), display_name]) AS text FROM identity WHERE login IS NULL
), logins AS (SELECT login FROM user_map UNION SELECT login FROM team_members),
cleaned AS (SELECT DISTINCT text, regexp_replace(lower(text), '[^\p{L}\p{N}]', '', 'g') AS t FROM (SELECT text FROM texts UNION SELECT login FROM logins)),
pieces AS (SELECT text, list_distinct(list_transform(range(1, length(t)), lambda i: substr(t, i, 2))) AS p FROM cleaned),
likeness AS (
  SELECT self, any_value(name) AS name, login,
    max(len(list_intersect(a.p, b.p)) / len(list_distinct(list_concat(a.p, b.p)))) AS similarity
  FROM texts JOIN pieces a USING (text) CROSS JOIN logins JOIN pieces b ON b.text = login
  WHERE len(a.p) > 0 AND len(b.p) > 0
  GROUP BY self, login
)
SELECT self, login, name, similarity, (row_number() OVER (PARTITION BY self ORDER BY similarity DESC, login))::INTEGER AS rank
FROM likeness WHERE similarity >= 0.5
