-- Covered members per branch and day, counted day by day.
WITH covered AS (
    SELECT DISTINCT id_usuario,
           unnest(generate_series(fecha_inicio, fecha_fin, INTERVAL 1 DAY))::DATE AS dia
    FROM usuarios_membresias WHERE fecha_fin > fecha_inicio
)
SELECT id_sede, today.dia, count(*) AS activos, count(*) - count(yesterday.dia) AS entradas
FROM covered today
JOIN usuarios member ON member.id = today.id_usuario
LEFT JOIN covered yesterday ON yesterday.id_usuario = member.id AND yesterday.dia = today.dia - 1
WHERE today.dia <= DATE '2025-05-31'
GROUP BY id_sede, today.dia
