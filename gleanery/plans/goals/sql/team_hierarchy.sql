-- DuckDB: every team's walk up its parent links, one step at a time.
WITH RECURSIVE links AS (
    SELECT child.team_id, parent.team_id AS parent_id
    FROM teams_raw AS child
    LEFT JOIN teams_raw AS parent ON parent.team_id = try_cast(regexp_extract(
        try_cast(child.team_data AS JSON) ->> 'parent_team_id', '^ *[+-]?[0-9]+ *$') AS BIGINT)
), walks AS (
    SELECT team_id, parent_id, [team_id] AS line, parent_id AS above FROM links
    UNION ALL
    SELECT walks.team_id, walks.parent_id, list_prepend(above, line), links.parent_id
    FROM walks JOIN links ON links.team_id = above
    WHERE NOT list_contains(line, above)
)
SELECT team_id, parent_id,
       CASE WHEN above IS NULL THEN 'rooted' WHEN above = team_id THEN 'in_loop'
            ELSE 'below_loop' END AS state,
       CASE WHEN above IS NULL THEN line[1] END AS root_id,
       CASE WHEN above IS NULL THEN len(line)::INT - 1 END AS depth,
       CASE WHEN above IS NULL THEN array_to_string(line, '/') END AS path
FROM walks
WHERE above IS NULL OR list_contains(line, above)
