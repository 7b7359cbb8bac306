WITH requests AS (
    SELECT DISTINCT seq, tipo,
           CASE tipo WHEN 'alta' THEN left(correo, 100) WHEN 'cancelacion' THEN id_reserva::VARCHAR
                     ELSE id_horario::VARCHAR END AS clave
    FROM solicitudes WHERE tipo IN ('alta', 'cancelacion', 'reserva')
), stored AS (
    SELECT 'alta' AS tipo, correo AS clave, id, NULL AS id_usuario FROM usuarios
    UNION ALL SELECT 'cancelacion', id::VARCHAR, id, id_usuario FROM reserva_clases
    UNION ALL SELECT 'reserva', id_horario::VARCHAR, id, id_usuario FROM reserva_clases
), found AS (
    SELECT *, count(*) OVER (PARTITION BY tipo, clave) AS filas
    FROM stored QUALIFY id = min(id) OVER (PARTITION BY tipo, clave)
)
SELECT seq, tipo, coalesce(filas, 0) AS filas, id, id_usuario
FROM requests LEFT JOIN found USING (tipo, clave)
