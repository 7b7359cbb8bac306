-- Every member's profile on the closing day.
WITH expiries AS (
    SELECT id_usuario AS id, max(fecha_fin) AS expiry FROM usuarios_membresias GROUP BY ALL
),
paid AS (
    SELECT id_usuario AS id, sum(monto) AS total, max(fecha_pago) AS ultimo_pago
    FROM (SELECT DISTINCT * FROM pagos) GROUP BY id_usuario
),
booked AS (
    SELECT booking.id_usuario AS id, kind.nombre AS clase, slot.fecha,
           count(*) OVER (PARTITION BY booking.id_usuario, kind.nombre) AS times
    FROM clases kind
    JOIN horarios slot ON slot.id_clase = kind.id
    JOIN reserva_clases booking ON booking.id_horario = slot.id
),
habits AS (
    SELECT id, count(*) AS reservas,
           max(fecha) FILTER (fecha <= DATE '2025-05-31') AS ultima_clase,
           min(fecha) FILTER (fecha > DATE '2025-05-31') AS proxima_clase,
           first(clase ORDER BY times DESC, clase) AS clase_favorita
    FROM booked GROUP BY id
)
SELECT id, (SELECT nombre FROM sedes WHERE sedes.id = usuarios.id_sede) AS sede,
       coalesce(total, 0)::DECIMAL(20, 2) AS total_pagado, ultimo_pago,
       CASE WHEN expiry IS NULL THEN 'SIN MEMBRESIA'
            WHEN expiry < DATE '2025-05-31' THEN 'VENCIDA'
            WHEN expiry < DATE '2025-06-30' THEN 'A PUNTO DE VENCER'
            ELSE 'VIGENTE' END AS estado_membresia,
       coalesce(reservas, 0) AS reservas, ultima_clase, proxima_clase, clase_favorita
FROM usuarios LEFT JOIN expiries USING (id) LEFT JOIN paid USING (id) LEFT JOIN habits USING (id)
