-- Stored responses with their state, and every reason an 'ok' response fails to decode.
-- Reads stored_rows (request_key, issue_no, cid, payload); shared by the statements whose first line names it.
parsed AS (
  SELECT request_key, issue_no, cid, payload, CASE WHEN json_valid(payload) THEN payload END AS j
  FROM stored_rows
),
responses AS (
  SELECT request_key, issue_no, cid, j AS payload,
    CASE WHEN payload = '' THEN 'deleted'
         WHEN j IS NULL THEN 'malformed'
         WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.errorMessages') IS NOT NULL THEN
           CASE WHEN json_type(j, '$.errorMessages') = 'ARRAY'
                 AND list_contains(list_transform(json_extract(j, '$.errorMessages[*]'),
                       lambda e: CASE WHEN json_type(e) = 'VARCHAR' THEN json_extract_string(e, '$') END),
                     'Issue Does Not Exist')
                THEN 'deleted' ELSE 'error' END
         ELSE 'ok' END AS state
  FROM parsed
),
ok AS (
  SELECT issue_no, request_key, cid, cid, payload, json_extract(payload, '$.fields') AS f
  FROM responses WHERE state = 'ok'
),
checks AS (
  -- top level
  SELECT issue_no, request_key, cid, 'key' AS field, 'missing' AS reason FROM ok WHERE json_type(payload, '$.key') IS NULL
  UNION ALL SELECT issue_no, request_key, cid, 'key', 'wrong_type' FROM ok
    WHERE json_type(payload, '$.key') IS NOT NULL AND json_type(payload, '$.key') <> 'VARCHAR'
  UNION ALL SELECT issue_no, request_key, cid, 'fields', 'missing' FROM ok WHERE f IS NULL
  UNION ALL SELECT issue_no, request_key, cid, 'fields', 'wrong_type' FROM ok WHERE f IS NOT NULL AND json_type(f) <> 'OBJECT'
  -- names outside the known set
  UNION ALL SELECT issue_no, request_key, cid, k, 'unknown_field'
    FROM (SELECT issue_no, request_key, cid, unnest(json_keys(f)) AS k FROM ok WHERE json_type(f) = 'OBJECT')
    WHERE k NOT IN ('project', 'issuekey', 'summary', 'reporter', 'creator', 'created', 'updated',
      'lastViewed', 'issuetype', 'priority', 'status', 'assignee', 'description', 'environment',
      'resolution', 'resolutiondate', 'duedate', 'versions', 'fixVersions', 'labels', 'issuelinks',
      'components', 'comment', 'attachment', 'votes', 'watches', 'customfield_10005',
      'customfield_10101', 'customfield_10106', 'customfield_10200', 'customfield_10201',
      'customfield_10202', 'subtasks', 'workratio')
  -- required names that are absent
  UNION ALL SELECT issue_no, request_key, cid, name, 'missing'
    FROM ok, (SELECT unnest(['reporter', 'created', 'updated', 'issuetype', 'priority', 'status', 'assignee',
      'environment', 'resolution', 'resolutiondate', 'labels', 'issuelinks', 'components']) AS name)
    WHERE json_type(f) = 'OBJECT' AND json_type(f, '$.' || name) IS NULL
  -- plain members
  UNION ALL SELECT issue_no, request_key, cid, 'project', 'wrong_type' FROM ok
    WHERE json_type(f, '$.project') IS NOT NULL AND coalesce(json_type(f, '$.project.key'), '') <> 'VARCHAR'
  UNION ALL SELECT issue_no, request_key, cid, name, 'wrong_type'
    FROM ok, (SELECT unnest(['issuekey', 'summary']) AS name)
    WHERE json_type(f, '$.' || name) IS NOT NULL AND json_type(f, '$.' || name) <> 'VARCHAR'
  UNION ALL SELECT issue_no, request_key, cid, name, 'wrong_type'
    FROM ok, (SELECT unnest(['description', 'environment']) AS name)
    WHERE json_type(f, '$.' || name) NOT IN ('VARCHAR', 'NULL')
  UNION ALL SELECT issue_no, request_key, cid, name, 'wrong_type'
    FROM ok, (SELECT unnest(['created', 'updated', 'resolutiondate']) AS name)
    WHERE json_type(f, '$.' || name) IS NOT NULL
      AND NOT (name = 'resolutiondate' AND json_type(f, '$.' || name) = 'NULL')
      AND NOT (json_type(f, '$.' || name) = 'VARCHAR' AND coalesce(
            try_strptime(json_extract_string(f, '$.' || name), '%Y-%m-%dT%H:%M:%S.%g%z'),
            try_strptime(json_extract_string(f, '$.' || name), '%Y-%m-%dT%H:%M:%S%z')) IS NOT NULL)
  UNION ALL SELECT issue_no, request_key, cid, name, 'wrong_type'
    FROM ok, (SELECT unnest(['reporter', 'creator']) AS name)
    WHERE json_type(f, '$.' || name) IS NOT NULL AND json_type(f, '$.' || name) <> 'OBJECT'
  UNION ALL SELECT issue_no, request_key, cid, name, 'incomplete_record'
    FROM ok, (SELECT unnest(['reporter', 'creator']) AS name)
    WHERE json_type(f, '$.' || name) = 'OBJECT'
      AND NOT (coalesce(json_type(f, '$.' || name || '.self'), '') = 'VARCHAR'
           AND coalesce(json_type(f, '$.' || name || '.name'), '') = 'VARCHAR'
           AND coalesce(json_type(f, '$.' || name || '.displayName'), '') = 'VARCHAR')
  UNION ALL SELECT issue_no, request_key, cid, name, 'wrong_type'
    FROM ok, (SELECT unnest(['issuetype', 'priority', 'status']) AS name)
    WHERE json_type(f, '$.' || name) IS NOT NULL AND coalesce(json_type(f, '$.' || name || '.name'), '') <> 'VARCHAR'
  UNION ALL SELECT issue_no, request_key, cid, 'resolution', 'wrong_type' FROM ok
    WHERE json_type(f, '$.resolution.name') IS NOT NULL AND json_type(f, '$.resolution.name') <> 'VARCHAR'
  -- lists
  UNION ALL SELECT issue_no, request_key, cid, name, 'wrong_type'
    FROM ok, (SELECT unnest(['versions', 'fixVersions', 'issuelinks', 'attachment', 'subtasks']) AS name)
    WHERE json_type(f, '$.' || name) IS NOT NULL AND json_type(f, '$.' || name) <> 'ARRAY'
  UNION ALL SELECT issue_no, request_key, cid, 'versions', 'incomplete_record'
    FROM ok
    WHERE json_type(f, '$.versions') = 'ARRAY'
      AND list_bool_or(list_transform(json_extract(f, '$.versions[*]'), lambda e:
            NOT (coalesce(json_type(e, '$.self'), '') = 'VARCHAR' AND coalesce(json_type(e, '$.name'), '') = 'VARCHAR'
             AND coalesce(json_type(e, '$.archived'), '') = 'BOOLEAN' AND coalesce(json_type(e, '$.released'), '') = 'BOOLEAN')))
  UNION ALL SELECT issue_no, request_key, cid, 'fixVersions', 'incomplete_record'
    FROM ok
    WHERE json_type(f, '$.fixVersions') = 'ARRAY'
      AND list_bool_or(list_transform(json_extract(f, '$.fixVersions[*]'), lambda e:
            NOT (coalesce(json_type(e, '$.self'), '') = 'VARCHAR' AND coalesce(json_type(e, '$.name'), '') = 'VARCHAR'
             AND coalesce(json_type(e, '$.archived'), '') = 'BOOLEAN' AND coalesce(json_type(e, '$.released'), '') = 'BOOLEAN')))
  UNION ALL SELECT issue_no, request_key, cid, 'labels', 'wrong_type' FROM ok
    WHERE json_type(f, '$.labels') IS NOT NULL
      AND NOT (json_type(f, '$.labels') = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_extract(f, '$.labels[*]'), lambda e: json_type(e) = 'VARCHAR')), true))
  UNION ALL SELECT issue_no, request_key, cid, 'components', 'wrong_type' FROM ok
    WHERE json_type(f, '$.components') IS NOT NULL
      AND NOT (json_type(f, '$.components') = 'ARRAY'
           AND coalesce(list_bool_and(list_transform(json_extract(f, '$.components[*]'),
                 lambda e: coalesce(json_type(e, '$.name'), '') = 'VARCHAR')), true))
  UNION ALL SELECT issue_no, request_key, cid, 'issuelinks', 'unknown_link_type' FROM ok
    WHERE json_type(f, '$.issuelinks') = 'ARRAY'
      AND list_bool_or(list_transform(json_extract(f, '$.issuelinks[*]'), lambda e: NOT coalesce(
            json_type(e, '$.type.name') = 'VARCHAR' AND json_type(e, '$.type.inward') = 'VARCHAR'
            AND json_type(e, '$.type.outward') = 'VARCHAR'
            AND [json_extract_string(e, '$.type.name'), json_extract_string(e, '$.type.inward'),
                 json_extract_string(e, '$.type.outward')] IN (
              ['Relates', 'relates to', 'relates to'], ['Duplicate', 'is duplicated by', 'duplicates'],
              ['Blocks', 'is blocked by', 'blocks'], ['Cloners', 'is cloned by', 'clones'],
              ['Mention', 'is mentioned by', 'mentions']), false)))
  UNION ALL SELECT issue_no, request_key, cid, 'issuelinks', 'link_ends' FROM ok
    WHERE json_type(f, '$.issuelinks') = 'ARRAY'
      AND list_bool_or(list_transform(json_extract(f, '$.issuelinks[*]'), lambda e:
            (coalesce(json_type(e, '$.inwardIssue.key'), '') = 'VARCHAR')
              = (coalesce(json_type(e, '$.outwardIssue.key'), '') = 'VARCHAR')))
  UNION ALL SELECT issue_no, request_key, cid, 'comment', 'wrong_type' FROM ok
    WHERE json_type(f, '$.comment') IS NOT NULL AND coalesce(json_type(f, '$.comment.comments'), '') <> 'ARRAY'
  UNION ALL SELECT issue_no, request_key, cid, 'comment', 'incomplete_record' FROM ok
    WHERE json_type(f, '$.comment.comments') = 'ARRAY'
      AND list_bool_or(list_transform(json_extract(f, '$.comment.comments[*]'), lambda e: NOT (
            coalesce(json_type(e, '$.author.self'), '') = 'VARCHAR' AND coalesce(json_type(e, '$.author.name'), '') = 'VARCHAR'
            AND coalesce(json_type(e, '$.author.displayName'), '') = 'VARCHAR'
            AND coalesce(json_type(e, '$.updateAuthor.self'), '') = 'VARCHAR'
            AND coalesce(json_type(e, '$.updateAuthor.name'), '') = 'VARCHAR'
            AND coalesce(json_type(e, '$.updateAuthor.displayName'), '') = 'VARCHAR'
            AND coalesce(json_type(e, '$.body'), '') = 'VARCHAR'
            AND coalesce(json_type(e, '$.created'), '') = 'VARCHAR'
            AND coalesce(try_strptime(json_extract_string(e, '$.created'), '%Y-%m-%dT%H:%M:%S.%g%z'),
                         try_strptime(json_extract_string(e, '$.created'), '%Y-%m-%dT%H:%M:%S%z')) IS NOT NULL
            AND coalesce(json_type(e, '$.updated'), '') = 'VARCHAR'
            AND coalesce(try_strptime(json_extract_string(e, '$.updated'), '%Y-%m-%dT%H:%M:%S.%g%z'),
                         try_strptime(json_extract_string(e, '$.updated'), '%Y-%m-%dT%H:%M:%S%z')) IS NOT NULL)))
  UNION ALL SELECT issue_no, request_key, cid, 'attachment', 'incomplete_record' FROM ok
    WHERE json_type(f, '$.attachment') = 'ARRAY'
      AND list_bool_or(list_transform(json_extract(f, '$.attachment[*]'), lambda e: NOT (
            coalesce(json_type(e, '$.filename'), '') = 'VARCHAR'
            AND coalesce(json_type(e, '$.author.self'), '') = 'VARCHAR' AND coalesce(json_type(e, '$.author.name'), '') = 'VARCHAR'
            AND coalesce(json_type(e, '$.author.displayName'), '') = 'VARCHAR'
            AND coalesce(json_type(e, '$.created'), '') = 'VARCHAR'
            AND coalesce(try_strptime(json_extract_string(e, '$.created'), '%Y-%m-%dT%H:%M:%S.%g%z'),
                         try_strptime(json_extract_string(e, '$.created'), '%Y-%m-%dT%H:%M:%S%z')) IS NOT NULL
            AND coalesce(json_type(e, '$.size'), '') IN ('BIGINT', 'UBIGINT')
            AND coalesce(json_type(e, '$.mimeType'), '') = 'VARCHAR'
            AND coalesce(json_type(e, '$.content'), '') = 'VARCHAR')))
  UNION ALL SELECT issue_no, request_key, cid, 'votes', 'wrong_type' FROM ok
    WHERE json_type(f, '$.votes') IS NOT NULL
      AND (coalesce(json_type(f, '$.votes.votes'), '') NOT IN ('BIGINT', 'UBIGINT')
           OR (json_extract(f, '$.votes.votes')::BIGINT <> 0 AND coalesce(json_type(f, '$.votes.self'), '') <> 'VARCHAR'))
  UNION ALL SELECT issue_no, request_key, cid, 'watches', 'wrong_type' FROM ok
    WHERE json_type(f, '$.watches') IS NOT NULL
      AND (coalesce(json_type(f, '$.watches.watchCount'), '') NOT IN ('BIGINT', 'UBIGINT')
           OR (json_extract(f, '$.watches.watchCount')::BIGINT <> 0 AND coalesce(json_type(f, '$.watches.self'), '') <> 'VARCHAR'))
  UNION ALL SELECT issue_no, request_key, cid, 'subtasks', 'subtasks_not_empty' FROM ok
    WHERE json_type(f, '$.subtasks') = 'ARRAY' AND json_array_length(f, '$.subtasks') > 0
),
rejects AS (
  SELECT DISTINCT issue_no, request_key, field, reason FROM checks
),
rejected AS (
  SELECT DISTINCT cid FROM checks
),
states AS (
  SELECT r.request_key, r.issue_no, r.cid, r.state,
    CASE WHEN r.state = 'ok' AND NOT EXISTS (SELECT 1 FROM rejected x WHERE x.cid = r.cid)
         THEN 'live' WHEN r.state = 'deleted' THEN 'deleted' ELSE 'unresolved' END AS status,
    CASE WHEN r.state = 'ok' THEN 'rejected' WHEN r.state <> 'deleted' THEN r.state END AS reason,
    CASE WHEN r.state = 'ok' THEN json_extract_string(r.payload, '$.key') END AS response_key
  FROM responses r
),
numbers AS (
  SELECT n.issue_no, 'KX-' || n.issue_no AS request_key,
    coalesce(s.status, 'unresolved') AS status,
    coalesce(s.status = 'live' AND s.response_key <> 'KX-' || n.issue_no, false) AS is_moved,
    CASE WHEN coalesce(s.status, 'unresolved') = 'unresolved' THEN coalesce(s.reason, 'missing') END AS reason
  FROM (SELECT unnest(range((SELECT min(issue_no) FROM issue_snapshot), (SELECT max(issue_no) FROM issue_snapshot) + 1)) AS issue_no) n
  LEFT JOIN states s ON s.issue_no = n.issue_no
)
