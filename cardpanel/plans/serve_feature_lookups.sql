-- Status and JSON body (keys sorted, string values) of every distinct request.
SELECT request_id, user_id, status,
       CASE WHEN status = 200 THEN
         '{' || array_to_string(list_transform(list_sort(list_transform(fields, lambda f: f.name || chr(1) || f.value)),
                 lambda x: to_json(split_part(x, chr(1), 1)) || ':' || to_json(split_part(x, chr(1), 2))), ',') || '}'
       END AS body
FROM {{request_lookups}}
