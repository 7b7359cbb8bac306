-- The three most booked classes of every branch in every month.
WITH counts AS (
    SELECT id_sede, date_trunc('month', fecha)::DATE AS mes, kind.nombre AS clase,
           count(*) AS total_reservas
    FROM clases kind
    JOIN horarios slot ON slot.id_clase = kind.id
    JOIN reserva_clases booking ON booking.id_horario = slot.id
    WHERE id_sede IN (SELECT id FROM sedes)
    GROUP BY ALL
)
SELECT id_sede, mes,
       (row_number() OVER (PARTITION BY id_sede, mes ORDER BY total_reservas DESC, clase))::INT
           AS puesto,
       clase, total_reservas
FROM counts
QUALIFY puesto <= 3
