-- The state of every membership on the closing day.
WITH expiries AS (
    SELECT id_usuario AS id, max(fecha_fin) AS expiry FROM usuarios_membresias GROUP BY ALL
)
SELECT id, nombre,
       CASE WHEN expiry IS NULL THEN 'SIN MEMBRESIA'
            WHEN expiry < DATE '2025-05-31' THEN 'VENCIDA'
            WHEN expiry < DATE '2025-06-30' THEN 'A PUNTO DE VENCER'
            ELSE 'VIGENTE' END AS estado_membresia
FROM usuarios LEFT JOIN expiries USING (id)
