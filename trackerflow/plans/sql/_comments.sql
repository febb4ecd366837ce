-- Comments of the live issues with their instants.
comment_times AS (
  SELECT issue_no, (i - 1)::INTEGER AS pos, json_extract_string(c, '$.author.self') AS author_self,
    json_extract_string(c, '$.updateAuthor.self') AS editor_self,
    coalesce(try_strptime(json_extract_string(c, '$.created'), '%Y-%m-%dT%H:%M:%S.%g%z'),
             try_strptime(json_extract_string(c, '$.created'), '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS created,
    coalesce(try_strptime(json_extract_string(c, '$.updated'), '%Y-%m-%dT%H:%M:%S.%g%z'),
             try_strptime(json_extract_string(c, '$.updated'), '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS updated
  FROM (SELECT issue_no, unnest(json_extract(f, '$.comment.comments[*]')) AS c,
               generate_subscripts(json_extract(f, '$.comment.comments[*]'), 1) AS i FROM issues)
),
issue_times AS (
  SELECT issue_no,
    coalesce(try_strptime(json_extract_string(f, '$.created'), '%Y-%m-%dT%H:%M:%S.%g%z'),
             try_strptime(json_extract_string(f, '$.created'), '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS created,
    coalesce(try_strptime(json_extract_string(f, '$.updated'), '%Y-%m-%dT%H:%M:%S.%g%z'),
             try_strptime(json_extract_string(f, '$.updated'), '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS updated,
    coalesce(try_strptime(json_extract_string(f, '$.resolutiondate'), '%Y-%m-%dT%H:%M:%S.%g%z'),
             try_strptime(json_extract_string(f, '$.resolutiondate'), '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC'
      AS resolved
  FROM issues
)
