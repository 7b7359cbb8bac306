-- Bookings for days on which the member had no valid subscription.
SELECT booking.id AS id_reserva, id_usuario, id_horario, fecha,
       (SELECT max(fecha_fin) FROM usuarios_membresias held
        WHERE held.id_usuario = booking.id_usuario AND fecha_fin < fecha) AS ultimo_vencimiento
FROM reserva_clases booking JOIN horarios slot ON slot.id = id_horario
WHERE id_usuario IN (SELECT id FROM usuarios)
  AND NOT EXISTS (FROM usuarios_membresias held WHERE held.id_usuario = booking.id_usuario
                    AND fecha BETWEEN fecha_inicio AND fecha_fin)
