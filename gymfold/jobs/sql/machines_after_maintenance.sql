-- Each branch's machines before and after the accepted bookings.
WITH requests AS (SELECT DISTINCT * FROM solicitudes WHERE tipo = 'reserva'),
seats AS (
    SELECT id AS id_horario,
           cupo_max - (SELECT count(*) FROM reserva_clases stored
                       WHERE stored.id_horario = horarios.id) AS free
    FROM horarios
),
candidates AS (
    SELECT * FROM requests ANTI JOIN reserva_clases USING (id_usuario, id_horario)
    WHERE (con_fecha IS NOT TRUE OR fecha_reserva IS NOT NULL)
      AND (id_usuario IS NULL OR id_usuario IN (SELECT id FROM usuarios))
    QUALIFY id_usuario IS NULL
         OR row_number() OVER (PARTITION BY id_usuario, id_horario ORDER BY seq) = 1
),
queue AS (
    SELECT *, row_number() OVER (PARTITION BY id_horario ORDER BY seq) AS place
    FROM candidates JOIN seats USING (id_horario)
),
counted AS (
    SELECT seq, id_clase, kind.nombre AS clase,
           (SELECT count(*) FROM reserva_clases stored
            JOIN horarios held ON held.id = stored.id_horario
            WHERE held.id_clase = kind.id)
           + row_number() OVER (PARTITION BY id_clase ORDER BY seq) AS total_reservas,
           slot.id_sede
    FROM queue JOIN horarios slot ON slot.id = id_horario JOIN clases kind ON kind.id = id_clase
    WHERE place <= free
),
branches AS (
    SELECT id_sede, count(*) FILTER (estado = 1) AS activas_antes,
           count(*) FILTER (estado = 2) AS mantenimiento_antes,
           (SELECT count(*) FROM counted
            WHERE counted.id_sede = maquinas.id_sede AND total_reservas >= 10) AS firings
    FROM maquinas WHERE id_sede IS NOT NULL GROUP BY id_sede
)
SELECT id_sede, activas_antes, mantenimiento_antes, greatest(activas_antes - firings, 0) AS activas,
       mantenimiento_antes + least(activas_antes, firings) AS mantenimiento,
       greatest(firings - activas_antes, 0) AS sin_maquina
FROM branches
