-- DuckDB: the first page of every unchanged run of a url's pages.
WITH marked AS (
    SELECT *, row_number() OVER by_url = 1 OR html IS DISTINCT FROM lag(html) OVER by_url AS opens
    FROM raw_pages
    WINDOW by_url AS (PARTITION BY url ORDER BY crawl_date, id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY url ORDER BY crawl_date, id) AS run FROM marked
)
SELECT min(id) FILTER (opens) AS id, url, min(crawl_date) AS first_date,
       max(crawl_date) AS last_date, count(*) AS pages, min(length(html))::INT AS html_chars
FROM numbered
GROUP BY url, run
