-- DuckDB: the distinct page responses by ten-minute window and kind of status.
SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, count(*) AS responses,
       count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status IS NULL) AS no_answer,
       responses - ok - throttled - server_errors - no_answer AS other_failures,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM page_responses)
GROUP BY window_start
