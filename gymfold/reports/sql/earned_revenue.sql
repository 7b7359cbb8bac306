-- Revenue per plan and month, added up day by day.
WITH days AS (
    SELECT held.id, id_membresia, precio::DOUBLE / (fecha_fin - fecha_inicio) AS earned,
           unnest(range(fecha_inicio, fecha_fin, INTERVAL 1 DAY)) AS dia
    FROM usuarios_membresias held JOIN membresias plan ON plan.id = id_membresia
    WHERE fecha_fin > fecha_inicio
)
SELECT id_membresia, date_trunc('month', dia)::DATE AS mes, count(DISTINCT id) AS suscripciones,
       count(*) AS dias, fsum(earned) AS devengado
FROM days
GROUP BY ALL
