WITH lines AS (
    SELECT doc_id, line, row_number() OVER (ORDER BY doc_id, number) AS place,
           list_distinct(regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+')) AS tokens
    FROM (
        SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
), occurrences AS (
    SELECT place, len(tokens) AS size, unnest(tokens) AS token FROM lines
), repeated AS (
    SELECT DISTINCT later.place
    FROM occurrences later JOIN occurrences earlier USING (token)
    WHERE earlier.place < later.place
      AND 100 * least(earlier.size, later.size) >= 80 * greatest(earlier.size, later.size)
    GROUP BY later.place, earlier.place, later.size, earlier.size
    HAVING 100 * count(*) >= 80 * (later.size + earlier.size - count(*))
)
SELECT doc_id,
       if(any_value(text) IS NULL, NULL, coalesce(
           string_agg(line, chr(10) ORDER BY lines.place) FILTER (repeated.place IS NULL), ''
       )) AS text,
       count(*) FILTER (len(tokens) > 0) AS n_lines,
       count(repeated.place) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN repeated ON repeated.place = lines.place
GROUP BY doc_id
