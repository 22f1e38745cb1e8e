-- DuckDB: the pairs of teams that share at least half of the people in either.
WITH lists AS (
    SELECT team_id, json_extract(try_cast(team_member_data AS JSON), '$.team_members[*]') AS members
    FROM team_members_raw
), people AS (
    SELECT DISTINCT team_id,
           try_cast(regexp_extract(unnest(members) ->> 'id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS person
    FROM lists
    WHERE list_bool_and([json_type(one) = 'OBJECT' FOR one IN members])
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY team_id)::INT AS size FROM people WHERE person IS NOT NULL
)
SELECT a.team_id AS team_a, b.team_id AS team_b, a.size AS size_a, b.size AS size_b,
       count(*)::INT AS shared, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized AS a
JOIN sized AS b ON a.person = b.person AND a.team_id < b.team_id
GROUP BY a.team_id, b.team_id, a.size, b.size
HAVING 3 * count(*) >= a.size + b.size
