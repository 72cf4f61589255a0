-- The basic measures of each document, and whether it passes all quality rules.
WITH phrases AS (
    SELECT doc_id, place, word, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM document_words)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, place
    FROM phrases
    WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
),
measured AS (
    SELECT *,
           list_filter(string_split(text, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
           len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_covered, 0) AS n_repeat_words,
           len(list_filter(words, lambda word: NOT regexp_matches(word, '\pL'))) AS n_letterless,
           len(regexp_extract_all(text, '\p{Lu}')) AS n_capitals,
           len(regexp_extract_all(text,
               '(?i)\b(asshole|bastard|bitch|clown|cretin|disgusting|dumbass|idiot|imbecile|'
               || 'jackass|loser|moron|pathetic|scum|scumbag|stupid|trash|worthless)\b')) AS n_insults
    FROM document_words LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines)
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words AND 10 * n_symbols <= n_words
           AND 5 * n_letterless <= n_words AND 5 * n_capitals <= 2 * length(text)
           AND n_insults <= greatest(length(text) / 2000, 1) AS kept
FROM measured
