WITH split AS (
    SELECT doc_id, source AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
word AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
passage AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER eight AS wording
    FROM word
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
),
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM passage QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1), range(8) steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 4 * n_symbols > n_words OR 2 * n_dup_lines > len(lines)
               OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words AS failed
    FROM split LEFT JOIN repeated USING (doc_id)
),
record AS (
    SELECT host, count(*) AS size, count(*) FILTER (failed) AS failures FROM measured WHERE host IS NOT NULL GROUP BY host
),
moments AS (
    SELECT count(*) AS hosts, sum(size) AS total, sum(failures) / sum(size) AS mean,
           sum(size * size) AS squared_sizes, sum(failures * failures / size) AS squared_rates
    FROM record
),
beta AS (
    SELECT mean, squared_rates - total * mean * mean - mean * (1 - mean) * (hosts - 1) AS excess,
           mean * (1 - mean) * (total - squared_sizes / total - (hosts - 1)) AS possible,
           if(excess > 0 AND possible > 0, least(greatest(possible / excess - 1, 1), 1000), 1000) AS weight
    FROM moments
),
judged AS (
    SELECT *, (failures + mean * weight) / (size + weight) AS rate,
           CASE WHEN rate > 0.5 THEN 'blocked' WHEN rate <= 0.05 THEN 'trusted' ELSE 'watched' END AS host_verdict
    FROM measured LEFT JOIN record USING (host), beta
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND (host_verdict = 'trusted' OR host_verdict = 'watched' AND NOT failed) AS kept,
       host, round(rate, 6) AS host_failure_rate, host_verdict
FROM judged
