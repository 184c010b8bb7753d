WITH RECURSIVE profiles AS MATERIALIZED (${return_profiles}),
links AS MATERIALIZED (
    SELECT a.ticker, b.ticker AS other
    FROM profiles a
    JOIN profiles b ON a.report_date = b.report_date AND a.ticker <> b.ticker
    GROUP BY a.ticker, b.ticker
    HAVING sum(a.value * b.value) >= 0.6
),
reach AS (
    SELECT DISTINCT ticker, ticker AS member FROM profiles
    UNION
    SELECT reach.ticker, other FROM reach JOIN links ON links.ticker = member
)
SELECT ticker, min(member) AS cluster_ticker, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.ticker = reach.ticker) AS link_count
FROM reach
GROUP BY ticker
