-- The outcome of every booking request.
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
accepted AS (SELECT * FROM queue WHERE place <= free),
judged AS (
    SELECT requests.*,
           CASE WHEN seats.free <= 0 OR last_in.seq < requests.seq THEN 'FULL'
                WHEN requests.con_fecha AND requests.fecha_reserva IS NULL THEN 'NULL_VALUE'
                WHEN same.seq < requests.seq OR EXISTS (
                    FROM reserva_clases stored WHERE stored.id_usuario = requests.id_usuario
                      AND stored.id_horario = requests.id_horario) THEN 'DUPLICATE'
                WHEN requests.id_horario IS NOT NULL AND seats.free IS NULL THEN 'FOREIGN_KEY'
                WHEN requests.id_usuario IS NOT NULL
                 AND requests.id_usuario NOT IN (SELECT id FROM usuarios) THEN 'FOREIGN_KEY'
                ELSE 'OK' END AS outcome
    FROM requests
    LEFT JOIN seats USING (id_horario)
    LEFT JOIN accepted same USING (id_horario, id_usuario)
    LEFT JOIN (FROM accepted WHERE place = free) last_in USING (id_horario)
)
SELECT seq, id_usuario, id_horario, outcome,
       CASE WHEN outcome = 'OK' THEN (SELECT coalesce(max(id), 0) FROM reserva_clases)
            + row_number() OVER (PARTITION BY outcome ORDER BY seq) END AS id,
       CASE WHEN outcome = 'OK' THEN if(con_fecha, fecha_reserva, momento) END AS fecha_reserva,
       CASE WHEN outcome = 'FULL' THEN 'No hay cupos disponibles para la clase ' || id_horario END
           AS message
FROM judged
