-- The booking history of the featured branch.
SELECT booking.id_usuario, member.nombre AS nombre_usuario, kind.nombre AS clase, slot.fecha,
       CAST(TIME '00:00:00' + to_seconds(slot.hora_inicio) AS VARCHAR) AS hora_inicio,
       CAST(TIME '00:00:00' + to_seconds(slot.hora_fin) AS VARCHAR) AS hora_fin,
       staff.nombre AS instructor, branch.nombre AS sede
FROM clases kind
JOIN horarios slot ON slot.id_clase = kind.id
JOIN reserva_clases booking ON booking.id_horario = slot.id
JOIN sedes branch ON branch.id = slot.id_sede
JOIN trabajadores staff ON staff.id = slot.id_trabajador
JOIN usuarios member ON member.id = booking.id_usuario
WHERE branch.nombre = 'Club Almirén'
