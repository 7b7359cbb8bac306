-- The serial number that every requested row draws.
WITH draws AS (
    SELECT DISTINCT seq,
           CASE WHEN tipo = 'alta' THEN 'usuarios'
                WHEN tipo = 'reserva' THEN 'reserva_clases'
                WHEN tipo = 'insercion' AND tabla IN ('pagos', 'horarios', 'usuarios_membresias')
                THEN tabla END AS tabla
    FROM solicitudes
),
highest (tabla, id) AS (
    SELECT 'usuarios', max(id) FROM usuarios
    UNION ALL SELECT 'reserva_clases', max(id) FROM reserva_clases
    UNION ALL SELECT 'pagos', max(id) FROM pagos
    UNION ALL SELECT 'horarios', max(id) FROM horarios
    UNION ALL SELECT 'usuarios_membresias', max(id) FROM usuarios_membresias
)
SELECT seq, tabla, coalesce(id, 0) + row_number() OVER (PARTITION BY tabla ORDER BY seq) AS id
FROM draws JOIN highest USING (tabla)
