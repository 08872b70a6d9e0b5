WITH term AS (
    SELECT search_text, unnest(string_split(search_text, ' ')) AS word
    FROM (VALUES ('lantern harbor'), ('winter courier secret'), ('café violin')) asked (search_text)
),
scored AS (
    SELECT search_text, film_id, sum(hits * pow(log10((SELECT count(*) FROM film) / film_count), 2)) AS score
    FROM term JOIN (${fulltext_index}) USING (word)
    GROUP BY 1, 2
)
SELECT search_text,
       row_number() OVER (PARTITION BY search_text ORDER BY round(score, 9) DESC, film_id)::INTEGER AS search_rank,
       film_id, score
FROM scored
QUALIFY search_rank <= 20
