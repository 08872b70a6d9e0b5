SELECT film_id, title, sum(hits)::BIGINT AS hits
FROM film JOIN (${fulltext_index}) USING (film_id)
WHERE word IN ('lantern', 'harbor', 'café')
GROUP BY 1, 2
