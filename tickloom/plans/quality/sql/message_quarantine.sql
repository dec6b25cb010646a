SELECT message_id,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty'
            WHEN text IS NULL THEN 'not_json'
            WHEN json_type(text) <> 'OBJECT' THEN 'not_object'
            WHEN coalesce(json_type(text, '$.data'), 'NULL') = 'NULL' THEN 'no_data'
            WHEN json_type(text, '$.data') <> 'ARRAY'
              OR NOT list_has_all(['OBJECT', 'NULL'], json_type(text, '$.data[*]')) THEN 'bad_data'
            WHEN json_array_length(text, '$.data') = 0 THEN 'empty_data'
            WHEN json_type(text, '$.timestamp') NOT IN ('BIGINT', 'UBIGINT')
              OR try_cast(text ->> '$.timestamp' AS BIGINT) IS NULL THEN 'bad_timestamp'
       END AS reason,
       coalesce(octet_length(value), 0) AS size_bytes
FROM message_texts WHERE reason IS NOT NULL
