-- The most booked seats in use at once, tried at every session's start.
WITH occupancy AS (
    SELECT *, (SELECT count(*) FROM reserva_clases WHERE id_horario = horarios.id) AS booked
    FROM horarios
),
busy AS (SELECT * FROM occupancy WHERE booked > 0 AND hora_fin > hora_inicio)
SELECT id_sede, fecha, sum(booked)::BIGINT AS pico, hora_pico
FROM (SELECT DISTINCT id_sede, fecha, hora_inicio AS hora_pico FROM busy)
JOIN busy USING (id_sede, fecha)
WHERE hora_inicio <= hora_pico AND hora_pico < hora_fin
GROUP BY id_sede, fecha, hora_pico
QUALIFY row_number() OVER (PARTITION BY id_sede, fecha ORDER BY pico DESC, hora_pico) = 1
