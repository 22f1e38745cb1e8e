-- DuckDB: the stored teams whose id and epoch fields fit their types.
WITH texts AS (
    SELECT *, doc ->> 'team_owner' AS owned_by, doc ->> 'created_at' AS created,
           doc ->> 'updated_at' AS updated
    FROM (SELECT team_id, try_cast(team_data AS JSON) AS doc FROM teams_raw)
), typed AS (
    SELECT *, try_cast(regexp_extract(owned_by, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS team_owner,
           try_cast(regexp_extract(created, '^ *[+-]?[0-9]+ *$') AS INT) AS created_second,
           try_cast(regexp_extract(updated, '^ *[+-]?[0-9]+ *$') AS INT) AS updated_second
    FROM texts
)
SELECT team_id, doc ->> 'team_name' AS team_name, doc ->> 'team_type' AS team_type,
       make_timestamp(created_second * 1000000::BIGINT) AS created_at, team_owner,
       make_timestamp(updated_second * 1000000::BIGINT) AS updated_at,
       doc ->> 'external_id' AS external_id, doc ->> 'created_from' AS created_from,
       doc ->> 'parent_team_id' AS parent_team_id
FROM typed
WHERE (owned_by IS NULL) = (team_owner IS NULL)
  AND (created IS NULL) = (created_second IS NULL)
  AND (updated IS NULL) = (updated_second IS NULL)
