-- uses: message_terms
WITH counts AS (
    SELECT channel_name, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS channel_count
    FROM message_terms
    WHERE channel_name IS NOT NULL
    GROUP BY channel_name, term
), scored AS (
    SELECT *, term_count * ln((SELECT count(DISTINCT channel_name) FROM counts) / channel_count) AS score
    FROM counts
)
SELECT channel_name,
       (row_number() OVER (PARTITION BY channel_name ORDER BY round(score, 6) DESC, term))::INT AS place,
       term, term_count, channel_count, score
FROM scored
QUALIFY place <= 10
