-- DuckDB: the stored users whose id and epoch fields fit their types.
WITH texts AS (
    SELECT user_id, doc ->> 'email' AS email, doc ->> 'org_id' AS org, doc ->> 'status' AS status,
           doc ->> 'create_at' AS created, doc ->> 'external_id' AS external_id,
           doc ->> 'created_from' AS created_from, doc ->> 'last_visited_at' AS visited
    FROM (SELECT user_id, try_cast(user_data AS JSON) AS doc FROM users_raw)
), typed AS (
    SELECT *, try_cast(regexp_extract(org, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS org_id,
           try_cast(regexp_extract(created, '^ *[+-]?[0-9]+ *$') AS INT) AS created_second,
           try_cast(regexp_extract(visited, '^ *[+-]?[0-9]+ *$') AS INT) AS visited_second
    FROM texts
)
SELECT user_id, email, org_id, status, make_timestamp(created_second * 1000000::BIGINT) AS create_at,
       external_id, created_from, make_timestamp(visited_second * 1000000::BIGINT) AS last_visited_at
FROM typed
WHERE (org IS NULL) = (org_id IS NULL)
  AND (created IS NULL) = (created_second IS NULL)
  AND (visited IS NULL) = (visited_second IS NULL)
