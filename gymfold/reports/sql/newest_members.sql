-- The ten most recently registered members.
SELECT id, nombre, correo,
       (SELECT nombre FROM sedes WHERE sedes.id = usuarios.id_sede) AS sede,
       fecha_registro
FROM usuarios
ORDER BY fecha_registro DESC, id
LIMIT 10
