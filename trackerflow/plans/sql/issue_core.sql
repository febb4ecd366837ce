-- with: _stored, _responses, _issues
SELECT issue_no, issue_key,
  CASE WHEN json_type(f, '$.summary') IS NULL THEN '(This issues was deleted.)'
       ELSE json_extract_string(f, '$.summary') END AS summary,
  CASE WHEN json_type(f, '$.description') IS NULL THEN ':wastebasket:'
       ELSE json_extract_string(f, '$.description') END AS description,
  coalesce(try_strptime(json_extract_string(f, '$.created'), '%Y-%m-%dT%H:%M:%S.%g%z'),
           try_strptime(json_extract_string(f, '$.created'), '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS created,
  coalesce(try_strptime(json_extract_string(f, '$.updated'), '%Y-%m-%dT%H:%M:%S.%g%z'),
           try_strptime(json_extract_string(f, '$.updated'), '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS updated,
  coalesce(try_strptime(json_extract_string(f, '$.resolutiondate'), '%Y-%m-%dT%H:%M:%S.%g%z'),
           try_strptime(json_extract_string(f, '$.resolutiondate'), '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC'
    AS resolution_date,
  json_extract_string(f, '$.issuetype.name') AS issue_type,
  json_extract_string(f, '$.priority.name') AS priority,
  json_extract_string(f, '$.status.name') AS status,
  json_extract_string(f, '$.resolution.name') AS resolution,
  json_extract_string(f, '$.status.name') = 'CLOSED' AS closed,
  json_extract_string(f, '$.reporter.self') AS reporter_self,
  CASE WHEN json_type(f, '$.assignee.self') = 'VARCHAR' AND json_type(f, '$.assignee.name') = 'VARCHAR'
        AND json_type(f, '$.assignee.displayName') = 'VARCHAR'
       THEN json_extract_string(f, '$.assignee.self') END AS assignee_self,
  coalesce(json_array_length(f, '$.comment.comments'), 0)::INTEGER AS n_comments,
  coalesce(json_array_length(f, '$.attachment'), 0)::INTEGER AS n_attachments,
  coalesce(json_array_length(f, '$.issuelinks'), 0)::INTEGER AS n_links,
  coalesce(json_array_length(f, '$.fixVersions'), 0)::INTEGER AS n_fix_versions
FROM issues
