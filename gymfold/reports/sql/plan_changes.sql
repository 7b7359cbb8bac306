-- How members move from one plan to the next.
WITH moves AS (
    SELECT id_usuario, id_membresia AS id_hacia,
           lag(id_membresia) OVER (PARTITION BY id_usuario ORDER BY fecha_inicio, id) AS id_desde
    FROM usuarios_membresias WHERE id_membresia IN (SELECT id FROM membresias)
)
SELECT id_desde, id_hacia, count(*) AS cambios, count(DISTINCT id_usuario) AS usuarios,
       count(*) / sum(count(*)) OVER (PARTITION BY id_desde) AS proporcion
FROM moves
WHERE id_desde IS NOT NULL
GROUP BY id_desde, id_hacia
