-- with: _stored, _responses, _issues
, dated AS (
  SELECT json_extract_string(f, '$.priority.name') AS priority, list_transform(['created', 'resolutiondate', 'updated'], lambda m:
    coalesce(try_strptime(json_extract_string(f, '$.' || m), '%Y-%m-%dT%H:%M:%S.%g%z'),
             try_strptime(json_extract_string(f, '$.' || m), '%Y-%m-%dT%H:%M:%S%z'))) AS t
  FROM issues
), spans AS (
  SELECT priority, epoch_us(coalesce(t[2], (SELECT max(t[3]) FROM dated))) - epoch_us(t[1]) AS took, t[2] IS NOT NULL AS resolved FROM dated
), kept AS (SELECT * FROM spans WHERE took >= 0),
steps AS (
  SELECT a.priority, a.took, (SELECT count(*) FROM kept k WHERE k.priority = a.priority AND k.took = a.took AND k.resolved) AS r,
    (SELECT count(*) FROM kept k WHERE k.priority = a.priority AND k.took >= a.took) AS m
  FROM (SELECT DISTINCT priority, took FROM kept WHERE resolved) a
), shares AS (SELECT priority, took, product(1 - r / m) OVER (PARTITION BY priority ORDER BY took) AS share FROM steps)
SELECT priority, count(*) AS n_issues, count(*) FILTER (WHERE resolved) AS n_resolved,
  (SELECT min(took) FROM shares s WHERE s.priority = k.priority AND share <= 0.75 + 1e-9) / 86400000000.0 AS p25_days,
  (SELECT min(took) FROM shares s WHERE s.priority = k.priority AND share <= 0.5 + 1e-9) / 86400000000.0 AS median_days,
  (SELECT min(took) FROM shares s WHERE s.priority = k.priority AND share <= 0.25 + 1e-9) / 86400000000.0 AS p75_days
FROM kept k GROUP BY priority
