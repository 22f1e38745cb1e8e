-- DuckDB: the runs of consecutive crawl dates on which each product was seen.
WITH calendar AS (
    SELECT crawl_date, row_number() OVER (ORDER BY crawl_date) AS place
    FROM (SELECT DISTINCT crawl_date FROM raw_pages)
), seen AS (
    SELECT *, place - row_number() OVER (PARTITION BY id_num ORDER BY place) AS spell
    FROM (SELECT DISTINCT lower(string_split(url, '/')[6]) AS id_num, crawl_date FROM raw_pages)
    JOIN calendar USING (crawl_date)
    WHERE id_num IS NOT NULL
)
SELECT id_num, min(crawl_date) AS first_date, max(crawl_date) AS last_date,
       count(*)::INT AS dates_seen,
       (min(place) - lag(max(place)) OVER (PARTITION BY id_num ORDER BY spell) - 1)::INT AS dates_away,
       max(place) = (SELECT max(place) FROM calendar) AS ongoing
FROM seen
GROUP BY id_num, spell
