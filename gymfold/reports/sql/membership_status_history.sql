-- Members in each membership state at every month's end.
WITH closes AS (
    SELECT id, last_day(unnest(generate_series(
               date_trunc('month', fecha_registro), DATE '2025-05-31', INTERVAL 1 MONTH))) AS corte
    FROM usuarios
),
expiries AS (
    SELECT corte, (SELECT max(fecha_fin) FROM usuarios_membresias
                   WHERE id_usuario = closes.id AND fecha_inicio <= corte) AS expiry
    FROM closes
)
SELECT corte,
       CASE WHEN expiry IS NULL THEN 'SIN MEMBRESIA'
            WHEN expiry < corte THEN 'VENCIDA'
            WHEN expiry < corte + INTERVAL 1 MONTH THEN 'A PUNTO DE VENCER'
            ELSE 'VIGENTE' END AS estado_membresia,
       count(*) AS usuarios
FROM expiries
GROUP BY ALL
