-- DuckDB: the six landing tables of a store that held only the four raw document tables.
SELECT 'raw_pages' AS table_name, true AS created, 0::BIGINT AS row_count,
       'id,crawl_date,url,html' AS column_names
UNION ALL SELECT 'ads', true, 0, 'id,load_date,url,id_num,price,release_text,screen,color'
UNION ALL SELECT 'users_raw', false, count(*), 'user_id,datetime_load,user_data' FROM users_raw
UNION ALL SELECT 'teams_raw', false, count(*), 'team_id,datetime_load,team_data' FROM teams_raw
UNION ALL SELECT 'team_members_raw', false, count(*), 'team_id,datetime_load,team_member_data'
          FROM team_members_raw
UNION ALL SELECT 'goals_raw', false, count(*), 'goal_id,datetime_load,goal_data' FROM goals_raw
