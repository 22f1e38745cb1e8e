-- DuckDB: the urls that hold at least one page in 500.
SELECT url, count(*) AS pages, (SELECT count(url) FROM raw_pages) AS total_pages
FROM raw_pages
WHERE url IS NOT NULL
GROUP BY url
HAVING count(*) * 500 >= (SELECT count(url) FROM raw_pages)
