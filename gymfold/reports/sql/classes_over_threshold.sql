-- The classes with more than five bookings.
SELECT kind.nombre AS clase, count(*) AS total_reservas
FROM clases kind
JOIN horarios slot ON slot.id_clase = kind.id
JOIN reserva_clases booking ON booking.id_horario = slot.id
GROUP BY ALL
HAVING count(*) > 5
