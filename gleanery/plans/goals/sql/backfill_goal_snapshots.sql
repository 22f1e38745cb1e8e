-- DuckDB: each team's open goals after every sync, compared with those before it.
WITH days AS (
    SELECT sync_date AS day, lag(sync_date, 1, DATE '-infinity') OVER (ORDER BY sync_date) AS day_before
    FROM (SELECT DISTINCT sync_date FROM api_responses)
), responses AS (
    SELECT DISTINCT response_id, sync_date, goal_status, try_cast(body AS JSON) -> '$.data.goal' AS people
    FROM api_responses
    WHERE feed = 'goals' AND status = 200
), records AS (
    SELECT response_id, sync_date, goal_status, unnest(goals) AS doc, generate_subscripts(goals, 1) AS position
    FROM (SELECT *, json_extract(people, '$[*].people_goals[*]') AS goals FROM responses)
    WHERE len([1 FOR kind IN json_type(people, '$[*].people_goals') IF kind = 'ARRAY']) = json_array_length(people)
), versions AS (
    SELECT try_cast(regexp_extract(doc ->> 'goal_id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS goal_id, * FROM records
    UNION ALL BY NAME
    SELECT goal_id, DATE '-infinity' AS sync_date, try_cast(goal_data AS JSON) AS doc FROM goals_raw
), states AS (
    SELECT day, goal_id,
           try_cast(regexp_extract(doc ->> 'goal_status', '^ *[+-]?[0-9]+ *$') AS INT) AS status,
           try_cast(regexp_extract(doc ->> 'goal_team_id', '^ *[+-]?[0-9]+ *$') AS BIGINT) AS team_id,
           try_cast(regexp_extract(doc ->> 'goal_progress', '^[ 0-9.eE+-]+$') AS DECIMAL(38, 9)) AS progress
    FROM versions JOIN (SELECT day FROM days UNION SELECT day_before FROM days) ON sync_date <= day
    WHERE goal_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day, goal_id ORDER BY sync_date DESC, goal_status DESC NULLS LAST, response_id DESC, position DESC
    ) = 1
), stays AS (
    SELECT days.day, team_id, bool_or(states.day = days.day) AS is_open, bool_or(states.day = day_before) AS was_open,
           max(progress) FILTER (states.day = days.day) AS progress
    FROM states JOIN days ON states.day IN (days.day, day_before)
    WHERE status = 1 AND team_id IS NOT NULL
    GROUP BY days.day, team_id, goal_id
)
SELECT day AS snapshot_date, team_id, count(*) FILTER (is_open) AS open_goals,
       count(*) FILTER (NOT was_open) AS entered, count(*) FILTER (NOT is_open) AS exited,
       avg(progress) AS mean_progress
FROM stays
GROUP BY ALL
