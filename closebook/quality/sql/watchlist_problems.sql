WITH entries AS (
    SELECT list_id, coalesce(upper(trim(symbol, ' ')), '') AS symbol, count(*) AS entries
    FROM watchlists
    GROUP BY ALL
),
checked AS (
    SELECT entries.*,
           CASE WHEN entries.symbol = '' THEN 'blank'
                WHEN listings.symbol IS NULL THEN 'unlisted'
                WHEN delisted_on < DATE '2024-06-30' THEN 'delisted'
                WHEN entries.entries > 1 THEN 'repeated' END AS problem
    FROM entries
    LEFT JOIN listings ON listings.symbol = entries.symbol
)
SELECT *,
       (
           SELECT min(symbol)
           FROM listings
           WHERE problem = 'unlisted'
             AND regexp_replace(listings.symbol, '[^\pL\pN]', '', 'g')
                 = regexp_replace(checked.symbol, '[^\pL\pN]', '', 'g')
       ) AS suggestion
FROM checked
WHERE problem IS NOT NULL
