-- Every branch's key figures on the closing day.
WITH payments AS (SELECT DISTINCT * FROM pagos)
SELECT id, nombre,
       (SELECT count(*) FROM usuarios WHERE id_sede = branch.id) AS usuarios,
       (SELECT count(DISTINCT member.id)
        FROM usuarios member JOIN usuarios_membresias ON id_usuario = member.id
        WHERE id_sede = branch.id AND fecha_fin >= DATE '2025-05-31') AS usuarios_al_dia,
       (SELECT coalesce(sum(monto), 0)::DECIMAL(20, 2)
        FROM usuarios member JOIN payments ON id_usuario = member.id
        WHERE id_sede = branch.id) AS ingresos,
       (SELECT count(*) FROM trabajadores WHERE id_sede = branch.id) AS trabajadores,
       (SELECT count(*) FROM horarios WHERE id_sede = branch.id) AS sesiones,
       (SELECT count(*) FROM horarios slot JOIN reserva_clases ON id_horario = slot.id
        WHERE id_sede = branch.id) AS reservas,
       (SELECT count(*) FROM maquinas WHERE id_sede = branch.id AND estado = 1) AS maquinas_activas,
       (SELECT count(*) FROM maquinas WHERE id_sede = branch.id AND estado = 2)
           AS maquinas_en_mantenimiento
FROM sedes branch
