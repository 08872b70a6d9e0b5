WITH mirror AS (${film_text_sync})
FROM (WITH film AS (FROM mirror) ${fulltext_index})
