WITH changes AS (
    SELECT list_name, lower(split_part(pattern, '/', 1)) AS host,
           rtrim(regexp_extract(pattern, '/.*'), '/') AS path, listed_at AS valid_from,
           max(list_position(['remove', 'allow', 'block'], action)) AS strength
    FROM url_lists GROUP BY ALL
), intervals AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY list_name, host, path ORDER BY valid_from) AS valid_to
    FROM changes
), numbered AS (
    SELECT url, fetched_at, row_number() OVER () AS number,
           lower(regexp_extract(url, '//([^/?#:]+)', 1)) AS own_host,
           regexp_extract(url, '//[^/?#]+([^?#]*)', 1) AS own_path
    FROM captures
)
SELECT url, fetched_at, coalesce(strength = 3, false) AS blocked,
       count(host) OVER (PARTITION BY number) AS n_active,
       list_name, host || path AS pattern, valid_from, valid_to
FROM numbered LEFT JOIN intervals
  ON strength > 1 AND ends_with('.' || own_host, '.' || host)
 AND starts_with(own_path || '/', path || '/')
 AND fetched_at >= valid_from AND (valid_to IS NULL OR fetched_at < valid_to)
QUALIFY row_number() OVER (
    PARTITION BY number ORDER BY length(host) DESC, length(path) DESC, strength DESC, list_name
) = 1
