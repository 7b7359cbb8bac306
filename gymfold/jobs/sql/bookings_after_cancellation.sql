-- The bookings that survive all cancellation requests.
SELECT * FROM reserva_clases
WHERE id NOT IN (
    SELECT booking.id
    FROM solicitudes request
    JOIN reserva_clases booking ON booking.id = id_reserva
                               AND booking.id_usuario = request.id_usuario
    JOIN horarios slot ON slot.id = booking.id_horario
    JOIN usuarios_membresias held ON held.id_usuario = request.id_usuario
    WHERE tipo = 'cancelacion' AND held.fecha_fin >= momento::DATE
      AND slot.fecha + to_seconds(slot.hora_inicio) >= momento + INTERVAL 24 HOUR
)
