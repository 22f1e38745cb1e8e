-- DuckDB: the members with a good or missing id, from lists that hold nothing but objects.
WITH lists AS (
    SELECT team_id, json_extract(try_cast(team_member_data AS JSON), '$.team_members[*]') AS members
    FROM team_members_raw
), listed AS (
    SELECT team_id, unnest(members) AS member
    FROM lists
    WHERE list_bool_and([json_type(one) = 'OBJECT' FOR one IN members])
)
SELECT team_id, try_cast(regexp_extract(member ->> 'id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS id,
       member ->> 'email' AS email, member ->> 'last_name' AS last_name,
       member ->> 'team_role' AS team_role, member ->> 'first_name' AS first_name
FROM listed
WHERE id IS NOT NULL OR (member ->> 'id') IS NULL
