-- Each two sessions that need one instructor at the same time.
SELECT a.id AS id_horario_a, b.id AS id_horario_b, id_trabajador, fecha,
       least(a.hora_fin, b.hora_fin) - greatest(a.hora_inicio, b.hora_inicio) AS segundos
FROM horarios a JOIN horarios b USING (id_trabajador, fecha)
WHERE a.id < b.id AND segundos > 0
