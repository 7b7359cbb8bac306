-- How full sessions were by branch, weekday and hour.
WITH occupancy AS (
    SELECT *, (SELECT count(*) FROM reserva_clases WHERE id_horario = horarios.id) AS booked
    FROM horarios
)
SELECT id_sede, isodow(fecha)::INT AS dia_semana, hora_inicio // 3600 AS hora, count(*) AS sesiones,
       sum(cupo_max)::BIGINT AS cupos, sum(booked)::BIGINT AS reservas,
       count(*) FILTER (booked >= cupo_max) AS llenas, sum(booked) / sum(cupo_max) AS ocupacion
FROM occupancy
WHERE cupo_max > 0 AND fecha <= DATE '2025-05-31'
GROUP BY ALL
