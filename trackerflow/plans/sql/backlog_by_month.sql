-- with: _stored, _responses, _issues
, dated AS (
  SELECT issue_no,
    coalesce(try_strptime(json_extract_string(f, '$.created'), '%Y-%m-%dT%H:%M:%S.%g%z'),
             try_strptime(json_extract_string(f, '$.created'), '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS opened,
    coalesce(try_strptime(json_extract_string(f, '$.resolutiondate'), '%Y-%m-%dT%H:%M:%S.%g%z'),
             try_strptime(json_extract_string(f, '$.resolutiondate'), '%Y-%m-%dT%H:%M:%S%z')) AT TIME ZONE 'UTC' AS resolved,
    list_distinct(list_transform(coalesce(json_extract(f, '$.components[*]'), []), lambda c: json_extract_string(c, '$.name'))) AS names
  FROM issues
), parts AS (SELECT opened, resolved, unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS component FROM dated),
events AS (
  SELECT component, date_trunc('month', opened)::DATE AS month, 1 AS o, 0 AS r FROM parts
  UNION ALL SELECT component, date_trunc('month', resolved)::DATE, 0, 1 FROM parts WHERE resolved IS NOT NULL
), grid AS (
  SELECT component, unnest(generate_series(min(month), (SELECT max(month) FROM events), INTERVAL 1 MONTH))::DATE AS month
  FROM events GROUP BY component
)
SELECT g.component, g.month, count(*) FILTER (WHERE e.month = g.month AND o = 1) AS n_opened,
  count(*) FILTER (WHERE e.month = g.month AND r = 1) AS n_resolved, (sum(o) - sum(r))::BIGINT AS n_open
FROM grid g JOIN events e ON e.component IS NOT DISTINCT FROM g.component AND e.month <= g.month
GROUP BY g.component, g.month
