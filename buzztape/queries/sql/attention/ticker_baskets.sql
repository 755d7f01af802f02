-- Tickers grouped by everything they can reach through links.
-- uses: ticker_co_mentions
WITH RECURSIVE linked AS (
    SELECT unnest([ticker_a, ticker_b]) AS near, unnest([ticker_b, ticker_a]) AS far
    FROM ticker_co_mentions
    WHERE posts_together >= 3 AND 50 * posts_together >= posts_a + posts_b - posts_together
),
reachable AS (
    SELECT ticker, ticker AS near FROM mention_events
    UNION
    SELECT ticker, far FROM reachable JOIN linked USING (near)
),
members AS (SELECT ticker, min(near) AS basket, count(DISTINCT near) AS basket_size FROM reachable GROUP BY ticker)
SELECT *, (SELECT count(*) FROM linked WHERE near = ticker) AS links
FROM members
JOIN (
    SELECT basket, count(DISTINCT post_id) AS basket_posts
    FROM members JOIN mention_events USING (ticker)
    GROUP BY basket
) USING (basket)
