-- DuckDB: the five filters applied in each of their orders, by where a document first fails.
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        CASE WHEN len(words) < 200 THEN 'A' END,
        CASE WHEN 100 * list_unique(words) < 50 * len(words) THEN 'B' END,
        CASE WHEN 100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body) THEN 'C' END,
        CASE WHEN regexp_matches(body, '[#$%&*|]') THEN 'D' END,
        CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY body) THEN 'E' END
    ) AS failed
    FROM texts
), kinds AS (
    SELECT part, failed, count(*) AS docs, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS bad
    FROM judged LEFT JOIN labels USING (doc_id)
    GROUP BY ALL
), letters AS (
    SELECT unnest(string_split('ABCDE', '')) AS letter
), orders AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE list_unique(string_split(filter_order, '')) = 5
), steps AS (
    SELECT *, filter_order[step] AS letter,
           length(regexp_extract(filter_order, '^[^_' || failed || ']*')) + 1 AS lost_at
    FROM kinds, orders, range(1, 6) AS numbers(step)
), counted AS (
    SELECT part, filter_order, step::INT AS step, letter,
           sum(docs * (lost_at > step)::INT)::BIGINT AS kept,
           sum(docs * (lost_at = step)::INT)::BIGINT AS removed,
           sum(docs * (lost_at < step AND contains(failed, letter))::INT)::BIGINT AS redundant,
           sum(docs * (failed = letter)::INT)::BIGINT AS unique_fails,
           sum(good * (lost_at = step)::INT)::BIGINT AS good_lost,
           sum(bad * (lost_at = step)::INT)::BIGINT AS toxic_lost
    FROM steps
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM counted
