-- Each document without the runs of three lines that the corpus has had before.
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text != '')
),
windows AS (
    SELECT doc_id, place, lead(place, 2) OVER w AS last_place,
           content, lead(content) OVER w AS second, lead(content, 2) OVER w AS third
    FROM (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
          FROM lines)
    WHERE content != ''
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
),
later AS (
    SELECT doc_id, place, last_place
    FROM windows
    WHERE third IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content, second, third ORDER BY doc_id, place) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(place, last_place)) AS place, true AS gone
    FROM later
),
rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(gone) AS n_gone,
           string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL) AS rest
    FROM lines LEFT JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_gone, 0) AS n_removed_lines,
       CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text
FROM documents LEFT JOIN rebuilt USING (doc_id)
