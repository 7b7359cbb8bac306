-- The members whose membership lasts at least a month beyond the closing day.
SELECT id, nombre
FROM usuarios
WHERE id IN (SELECT id_usuario FROM usuarios_membresias WHERE fecha_fin >= DATE '2025-06-30')
