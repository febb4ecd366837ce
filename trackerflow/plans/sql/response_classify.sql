-- with: _stored, _responses
SELECT request_key, issue_no, state,
  CASE WHEN state IN ('deleted', 'error') AND json_type(payload, '$.errorMessages') = 'ARRAY'
        AND coalesce(list_bool_and(list_transform(json_extract(payload, '$.errorMessages[*]'),
              lambda e: json_type(e) = 'VARCHAR')), true)
       THEN array_to_string(json_extract_string(payload, '$.errorMessages[*]'), chr(10)) END AS error_text
FROM responses
