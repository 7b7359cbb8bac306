-- The share of expired subscriptions that were renewed within 30 days.
WITH valid AS (SELECT * FROM usuarios_membresias WHERE fecha_fin > fecha_inicio),
expired AS (
    SELECT *, EXISTS (FROM valid later
                      WHERE later.id_usuario = valid.id_usuario
                        AND later.fecha_fin > valid.fecha_fin
                        AND later.fecha_inicio <= valid.fecha_fin + 30) AS renewed
    FROM valid WHERE fecha_fin <= DATE '2025-05-01'
)
SELECT id_membresia, date_trunc('month', fecha_fin)::DATE AS mes, count(*) AS vencidas,
       count(*) FILTER (renewed) AS renovadas, avg(renewed::INT) AS tasa
FROM expired
GROUP BY ALL
