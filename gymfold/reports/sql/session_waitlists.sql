-- The members whom a full session turns away.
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
)
SELECT id_horario, place - greatest(free, 0) AS puesto, seq, id_usuario, momento
FROM queue
WHERE place > free
