-- with: _stored, _responses, _issues
, words AS (
  SELECT DISTINCT issue_no, unnest(regexp_extract_all(lower(concat_ws(' ',
    json_extract_string(f, '$.summary'), json_extract_string(f, '$.description'))), '[\p{L}\p{N}]+')) AS word
  FROM issues
), weights AS (
  SELECT word, ln((SELECT count(*) FROM issues) / count(*)) ** 2 AS w FROM words GROUP BY word
), vectors AS (SELECT issue_no, word, w FROM words JOIN weights USING (word)),
lengths AS (SELECT issue_no, sqrt(sum(w)) AS length FROM vectors GROUP BY issue_no),
asking AS (
  SELECT issue_no FROM issues WHERE json_extract_string(f, '$.resolution.name') = 'Duplicate'
    AND issue_no NOT IN (SELECT issue_no FROM edges WHERE kind = 'Duplicate')
), scores AS (
  SELECT a.issue_no, b.issue_no AS original_no, round(sum(a.w) / (any_value(x.length) * any_value(y.length)), 9) AS score
  FROM asking JOIN vectors a USING (issue_no) JOIN vectors b ON a.word = b.word AND a.issue_no <> b.issue_no
  JOIN lengths x ON x.issue_no = a.issue_no JOIN lengths y ON y.issue_no = b.issue_no
  WHERE x.length * y.length > 0
  GROUP BY a.issue_no, b.issue_no
), ranked AS (
  SELECT issue_no, (row_number() OVER (PARTITION BY issue_no ORDER BY score DESC, original_no))::INTEGER AS rank, original_no, score
  FROM scores WHERE score > 0
)
SELECT * FROM ranked WHERE rank <= 5
