WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), terms AS (
    SELECT document, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), kept AS (
    SELECT lang, term FROM terms GROUP BY ALL HAVING count(DISTINCT document) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, count(document)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN terms USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT *, count(*) OVER (PARTITION BY lang, source) AS v,
           1 + 1000000000 * (n + 1) // (sum(n) OVER (PARTITION BY lang, source) + v) AS p,
           1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 1)
               // (sum(n) OVER (PARTITION BY lang) + v) AS q
    FROM counts
), priced AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // b.p), 0) AS value
    FROM sources own
    JOIN sources other ON other.lang = own.lang AND other.source != own.source
    LEFT JOIN shares a ON a.lang = own.lang AND a.source = own.source
    LEFT JOIN shares b ON b.lang = a.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM priced
QUALIFY part = 'pair' OR rank <= 200
