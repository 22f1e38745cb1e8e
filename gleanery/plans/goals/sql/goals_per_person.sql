-- DuckDB: the number of goals under each person of each usable goal response.
WITH responses AS (
    SELECT DISTINCT response_id, sync_date, goal_status,
           json_extract(try_cast(body AS JSON), '$.data.goal[*]') AS people
    FROM api_responses
    WHERE feed = 'goals' AND status = 200
), entries AS (
    SELECT response_id, sync_date, goal_status, unnest(people) AS entry,
           generate_subscripts(people, 1) AS place
    FROM responses
    WHERE list_bool_and([coalesce(json_type(one, 'people_goals'), '') = 'ARRAY' FOR one IN people])
)
SELECT response_id, place::INT AS person, sync_date, goal_status, entry ->> 'user_email' AS user_email,
       json_array_length(entry, 'people_goals')::INT AS goals
FROM entries
