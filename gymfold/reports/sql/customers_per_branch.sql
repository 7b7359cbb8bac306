-- Members and their booked classes per branch name and customer label.
WITH expiries AS (
    SELECT id_usuario AS id, max(fecha_fin) AS expiry FROM usuarios_membresias GROUP BY ALL
),
history AS (
    SELECT booking.id_usuario AS id, booking.id AS booking_id
    FROM clases kind
    JOIN horarios slot ON slot.id_clase = kind.id
    JOIN reserva_clases booking ON booking.id_horario = slot.id
    WHERE slot.id_sede IN (SELECT id FROM sedes)
      AND slot.id_trabajador IN (SELECT id FROM trabajadores)
)
SELECT branch.nombre AS sede,
       CASE WHEN expiry IS NULL THEN 'Sin Membresia'
            WHEN expiry < DATE '2025-05-31' THEN 'Cliente Inactivo'
            WHEN expiry < DATE '2025-06-30' THEN 'Requiere Renovacion'
            ELSE 'Cliente Activo' END AS estado_cliente,
       count(DISTINCT member.id) AS usuarios, count(booking_id) AS clases
FROM usuarios member
LEFT JOIN expiries USING (id)
LEFT JOIN history USING (id)
LEFT JOIN sedes branch ON branch.id = member.id_sede
GROUP BY ALL
