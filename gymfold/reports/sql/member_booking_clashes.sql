-- Sessions that a member has booked at the same time as others.
WITH booked AS (
    SELECT DISTINCT id_usuario, id_horario, fecha, hora_inicio, hora_fin
    FROM reserva_clases JOIN horarios slot ON slot.id = id_horario
    WHERE hora_fin > hora_inicio
)
SELECT id_usuario, this.id_horario, fecha, count(*) AS choques
FROM booked this JOIN booked other USING (id_usuario, fecha)
WHERE this.id_horario <> other.id_horario
  AND this.hora_inicio < other.hora_fin AND other.hora_inicio < this.hora_fin
GROUP BY ALL
