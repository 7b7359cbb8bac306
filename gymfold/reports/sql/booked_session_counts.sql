-- Every member's number of booked sessions, and their first and last day.
WITH booked AS (
    SELECT booking.id_usuario AS id, slot.fecha
    FROM clases kind
    JOIN horarios slot ON slot.id_clase = kind.id
    JOIN reserva_clases booking ON booking.id_horario = slot.id
)
SELECT id, count(fecha) AS reservas, count(*) FILTER (fecha = DATE '2025-05-31') AS reservas_hoy,
       min(fecha) AS primera_fecha, max(fecha) AS ultima_fecha
FROM usuarios LEFT JOIN booked USING (id)
GROUP BY id
