-- Each member's runs of consecutive covered days, found day by day.
WITH covered AS (
    SELECT DISTINCT id_usuario,
           unnest(generate_series(fecha_inicio, fecha_fin, INTERVAL 1 DAY))::DATE AS dia
    FROM usuarios_membresias WHERE fecha_fin > fecha_inicio
),
runs AS (
    SELECT *, dia - (row_number() OVER (PARTITION BY id_usuario ORDER BY dia))::INT AS run
    FROM covered
),
spells AS (
    SELECT id_usuario, min(dia) AS inicio, max(dia) AS fin FROM runs GROUP BY id_usuario, run
)
SELECT *,
       (SELECT count(*) FROM usuarios_membresias held
        WHERE held.id_usuario = spells.id_usuario AND fecha_fin > fecha_inicio
          AND fecha_inicio BETWEEN inicio AND fin) AS suscripciones,
       (inicio - lag(fin) OVER (PARTITION BY id_usuario ORDER BY inicio) - 1)::INT AS dias_pausa
FROM spells
