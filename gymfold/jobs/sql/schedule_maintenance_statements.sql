-- The alerts that the stored bookings raise, taken as one statement per day.
WITH counted AS (
    SELECT booking.id AS id_reserva, fecha_reserva::DATE AS dia, id_clase,
           count(*) OVER (PARTITION BY id_clase ORDER BY dia) AS total_reservas, id_sede
    FROM clases kind
    JOIN horarios slot ON slot.id_clase = kind.id
    JOIN reserva_clases booking ON booking.id_horario = slot.id
),
firings AS (
    SELECT *, row_number() OVER (PARTITION BY id_sede ORDER BY dia, id_reserva) AS turn
    FROM counted WHERE total_reservas >= 10
),
active AS (
    SELECT id AS id_maquina, id_sede, row_number() OVER (PARTITION BY id_sede ORDER BY id) AS turn
    FROM maquinas WHERE estado = 1
)
SELECT id_reserva, dia, id_clase, total_reservas, id_sede, id_maquina IS NOT NULL AS asignada,
       id_maquina
FROM firings LEFT JOIN active USING (id_sede, turn)
