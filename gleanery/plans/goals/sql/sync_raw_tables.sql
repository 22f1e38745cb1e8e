-- DuckDB: what loading the four feeds does to each raw table, worked out on keys alone.
WITH responses AS (
    SELECT DISTINCT response_id, feed, team_id, CASE WHEN status = 200 THEN try_cast(body AS JSON) -> 'data' END AS data
    FROM api_responses
), opened AS (
    SELECT response_id, feed, team_id, CASE
        WHEN feed = 'users' AND json_type(data, 'user') = 'ARRAY' THEN json_extract(data, '$.user[*]')
        WHEN feed = 'teams' AND json_type(data, 'team') = 'ARRAY' THEN json_extract(data, '$.team[*]')
        WHEN feed = 'members' AND json_type(data, 'team') = 'OBJECT' THEN [json_extract(data, 'team')]
        WHEN feed = 'goals' AND json_type(data, 'goal') = 'ARRAY'
         AND len([1 FOR kind IN json_type(data, '$.goal[*].people_goals') IF kind = 'ARRAY'])
             = json_array_length(data, 'goal') THEN json_extract(data, '$.goal[*].people_goals[*]')
    END AS records
    FROM responses
), tables(feed, table_name, key_field) AS (
    VALUES ('users', 'users_raw', 'user_id'), ('teams', 'teams_raw', 'team_id'),
           ('members', 'team_members_raw', 'team_id'), ('goals', 'goals_raw', 'goal_id')
), keyed AS (
    SELECT response_id, feed, try_cast(regexp_extract(record ->> key_field, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS key
    FROM (SELECT response_id, feed, unnest(records) AS record FROM opened) JOIN tables USING (feed)
), taken AS (
    SELECT response_id, feed, records IS NULL AS has_failed
    FROM opened
    WHERE feed <> 'members'
       OR team_id IN (SELECT team_id FROM teams_raw UNION SELECT key FROM keyed WHERE feed = 'teams')
), loaded AS (
    SELECT feed, key FROM keyed SEMI JOIN taken USING (response_id)
), stored(feed, key) AS (
    SELECT 'users', user_id FROM users_raw UNION ALL SELECT 'teams', team_id FROM teams_raw
    UNION ALL SELECT 'members', team_id FROM team_members_raw UNION ALL SELECT 'goals', goal_id FROM goals_raw
)
SELECT table_name,
       (SELECT count(*) FROM stored WHERE feed = tables.feed) AS rows_before,
       (SELECT count(key) FROM (FROM loaded EXCEPT FROM stored) WHERE feed = tables.feed) AS inserted,
       (SELECT count(*) FROM (FROM loaded INTERSECT FROM stored) WHERE feed = tables.feed) AS replaced,
       (SELECT count(*) FROM (FROM stored EXCEPT FROM loaded) WHERE feed = tables.feed) AS untouched,
       (SELECT count(key) FROM (FROM stored UNION FROM loaded) WHERE feed = tables.feed) AS rows_after,
       (SELECT count(*) FROM loaded WHERE feed = tables.feed AND key IS NULL) AS skipped_records,
       (SELECT count(*) FROM taken WHERE feed = tables.feed AND has_failed) AS failed_responses
FROM tables
