-- with: _stored, _responses, _issues, _versions
SELECT self, name,
  CASE WHEN (release_text IS NOT NULL AND rel_date IS NULL) OR (user_text IS NOT NULL AND user_date IS NULL)
       THEN 'unparsable' ELSE 'mismatch' END AS problem,
  release_date
FROM version_dim_
WHERE (release_text IS NOT NULL AND rel_date IS NULL) OR (user_text IS NOT NULL AND user_date IS NULL)
   OR (rel_date IS NOT NULL AND user_date IS NOT NULL AND rel_date <> user_date)
