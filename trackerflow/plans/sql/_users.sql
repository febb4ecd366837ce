-- Every user occurrence of the live issues, the first copy of each user, and its login and display text.
occurrences AS (
  SELECT issue_no, 'reporter' AS role, 1 AS rank, 0 AS pos, json_extract(f, '$.reporter') AS u FROM issues
  UNION ALL SELECT issue_no, 'creator', 2, 0, json_extract(f, '$.creator') FROM issues
    WHERE json_type(f, '$.creator') = 'OBJECT'
  UNION ALL SELECT issue_no, 'assignee', 3, 0, json_extract(f, '$.assignee') FROM issues
    WHERE json_type(f, '$.assignee.self') = 'VARCHAR' AND json_type(f, '$.assignee.name') = 'VARCHAR'
      AND json_type(f, '$.assignee.displayName') = 'VARCHAR'
  UNION ALL SELECT issue_no, 'cc', 4, (i - 1)::INTEGER, u
    FROM (SELECT issue_no, unnest(json_extract(f, '$.customfield_10005[*]')) AS u,
                 generate_subscripts(json_extract(f, '$.customfield_10005[*]'), 1) AS i
          FROM issues
          WHERE json_type(f, '$.customfield_10005') = 'ARRAY'
            AND coalesce(list_bool_and(list_transform(json_extract(f, '$.customfield_10005[*]'), lambda e:
                  coalesce(json_type(e, '$.self') = 'VARCHAR' AND json_type(e, '$.name') = 'VARCHAR'
                           AND json_type(e, '$.displayName') = 'VARCHAR', false))), true))
  UNION ALL SELECT issue_no, 'comment_author', 5, (i - 1)::INTEGER, json_extract(c, '$.author')
    FROM (SELECT issue_no, unnest(json_extract(f, '$.comment.comments[*]')) AS c,
                 generate_subscripts(json_extract(f, '$.comment.comments[*]'), 1) AS i FROM issues)
  UNION ALL SELECT issue_no, 'comment_editor', 6, (i - 1)::INTEGER, json_extract(c, '$.updateAuthor')
    FROM (SELECT issue_no, unnest(json_extract(f, '$.comment.comments[*]')) AS c,
                 generate_subscripts(json_extract(f, '$.comment.comments[*]'), 1) AS i FROM issues)
  UNION ALL SELECT issue_no, 'attachment_author', 7, (i - 1)::INTEGER, json_extract(a, '$.author')
    FROM (SELECT issue_no, unnest(json_extract(f, '$.attachment[*]')) AS a,
                 generate_subscripts(json_extract(f, '$.attachment[*]'), 1) AS i FROM issues)
),
user_rows_ AS (
  SELECT issue_no, role, rank, pos, json_extract_string(u, '$.self') AS self, json_extract_string(u, '$.name') AS name,
    json_extract_string(u, '$.displayName') AS display_name,
    CASE WHEN json_extract_string(u, '$.emailAddress') IN ('', 'non-valid@e-mail.null') THEN NULL
         ELSE json_extract_string(u, '$.emailAddress') END AS email
  FROM occurrences
),
users_ AS (
  SELECT self, first(name ORDER BY issue_no, rank, pos) AS name,
    first(display_name ORDER BY issue_no, rank, pos) AS display_name,
    first(email ORDER BY issue_no, rank, pos) AS email, min(issue_no) AS first_issue_no, count(*) AS n_occurrences
  FROM user_rows_ GROUP BY self
),
identity AS (
  SELECT d.self, d.name, d.display_name, m.login,
    CASE WHEN m.login IS NOT NULL THEN '@' || m.login
         WHEN replace(d.display_name, '@', '-at-') = replace(d.name, '@', '-at-') THEN replace(d.name, '@', '-at-')
         ELSE replace(d.display_name, '@', '-at-') || ' (' || replace(d.name, '@', '-at-') || ')' END AS display
  FROM users_ d LEFT JOIN user_map m ON m.name = d.name
)
