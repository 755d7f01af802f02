-- The mood of each ticker-day by a word list.
-- uses: mention_events
WITH spoken AS (
    SELECT post_id, lower(unnest(words)) AS word, lower(unnest(list_prepend('', words))) AS previous
    FROM (SELECT post_id, regexp_extract_all(title, '[\pL\pN]+') AS words FROM staged_posts)
),
tones AS (
    SELECT post_id, coalesce(sum(if(previous IN ('not', 'no', 'never'), -weight, weight)), 0) AS tone
    FROM spoken LEFT JOIN tone_words USING (word)
    GROUP BY post_id
)
SELECT
    ticker, post_date, count(*) AS mention_count, count(*) FILTER (tone > 0) AS bullish_posts,
    count(*) FILTER (tone < 0) AS bearish_posts, count(*) FILTER (tone = 0) AS neutral_posts, mean(tone) AS avg_tone
FROM mention_events JOIN tones USING (post_id)
GROUP BY ALL
