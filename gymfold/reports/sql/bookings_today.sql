-- The sessions booked for the closing day.
SELECT booking.id_usuario, kind.nombre AS nombre_clase, slot.fecha,
       CAST(TIME '00:00:00' + to_seconds(slot.hora_inicio) AS VARCHAR) AS hora_inicio,
       CAST(TIME '00:00:00' + to_seconds(slot.hora_fin) AS VARCHAR) AS hora_fin
FROM clases kind
JOIN horarios slot ON slot.id_clase = kind.id
JOIN reserva_clases booking ON booking.id_horario = slot.id
WHERE booking.id_usuario IS NOT NULL AND slot.fecha = DATE '2025-05-31'
