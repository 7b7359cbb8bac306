-- Bookings beyond their session's capacity.
SELECT booking.id AS id_reserva, id_horario, id_usuario,
       row_number() OVER (PARTITION BY id_horario ORDER BY booking.id) AS puesto, cupo_max
FROM reserva_clases booking JOIN horarios slot ON slot.id = id_horario
QUALIFY puesto > cupo_max
