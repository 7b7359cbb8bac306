-- The members of the featured branch.
SELECT id, nombre, correo,
       (SELECT nombre FROM sedes WHERE sedes.id = usuarios.id_sede) AS sede,
       fecha_registro
FROM usuarios
WHERE id_sede IN (SELECT id FROM sedes WHERE nombre = 'Club Almirén')
