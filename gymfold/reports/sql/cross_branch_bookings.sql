-- Where the members of each branch take their classes.
SELECT member.id_sede AS id_sede_origen, slot.id_sede AS id_sede_destino, count(*) AS reservas,
       count(DISTINCT id_usuario) AS usuarios,
       count(*) / sum(count(*)) OVER (PARTITION BY member.id_sede) AS proporcion
FROM reserva_clases
JOIN usuarios member ON member.id = id_usuario
JOIN horarios slot ON slot.id = id_horario
WHERE member.id_sede IN (SELECT id FROM sedes) AND slot.id_sede IN (SELECT id FROM sedes)
GROUP BY member.id_sede, slot.id_sede
