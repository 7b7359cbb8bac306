-- The alerts that the accepted bookings raise, and the machines they take.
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
firings AS (
    SELECT *, row_number() OVER (PARTITION BY id_sede ORDER BY seq) AS turn
    FROM counted WHERE total_reservas >= 10
),
active AS (
    SELECT id AS id_maquina, id_sede, row_number() OVER (PARTITION BY id_sede ORDER BY id) AS turn
    FROM maquinas WHERE estado = 1
)
SELECT seq, id_clase, clase, total_reservas, id_sede,
       id_maquina IS NOT NULL AS asignada, id_maquina,
       printf('MANTENIMIENTO PROGRAMADO: La clase %s ha alcanzado %d reservas. '
              || 'Se ha programado mantenimiento para máquinas en la sede %s',
              clase, total_reservas, coalesce(id_sede::VARCHAR, '<NULL>')) AS message
FROM firings LEFT JOIN active USING (id_sede, turn)
