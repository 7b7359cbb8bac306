-- Requests per kind in hours that begin at every quarter of an hour.
WITH windows AS (
    SELECT DISTINCT seq, tipo,
           time_bucket(INTERVAL 15 MINUTE, momento) - to_minutes(unnest([0, 15, 30, 45])) AS inicio
    FROM solicitudes
)
SELECT inicio, inicio + INTERVAL 1 HOUR AS fin, tipo, count(*) AS solicitudes
FROM windows
GROUP BY ALL
