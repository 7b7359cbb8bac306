-- Sessions, teaching time and audience of every instructor per month.
WITH taught AS (SELECT *, date_trunc('month', fecha)::DATE AS mes FROM horarios),
hours AS (
    SELECT id_trabajador, mes, count(*) AS sesiones,
           sum(greatest(hora_fin - hora_inicio, 0))::BIGINT AS segundos
    FROM taught GROUP BY ALL
),
audience AS (
    SELECT id_trabajador, mes, count(id_horario) AS reservas, count(DISTINCT id_usuario) AS alumnos
    FROM taught LEFT JOIN reserva_clases ON id_horario = taught.id GROUP BY ALL
)
SELECT id_trabajador, mes, staff.nombre AS instructor, sesiones, segundos, reservas, alumnos
FROM hours JOIN audience USING (id_trabajador, mes)
JOIN trabajadores staff ON staff.id = id_trabajador
