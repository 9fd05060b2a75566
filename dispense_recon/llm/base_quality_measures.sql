-- The base measures of repetition_quality, from every three-word window of every text.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS first,
           unnest(words[2:]) AS second, unnest(words[3:]) AS third
    FROM texts
), windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, first, second, third) AS found
    FROM runs
    WHERE third IS NOT NULL
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM windows, range(3) AS steps(step)
    WHERE found > 1
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
