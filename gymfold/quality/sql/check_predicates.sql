-- Rows for which a declared condition is false.
WITH tests (table_name, id, rule, holds) AS (
    SELECT 'membresias', id, 'precio > 0', precio > 0 FROM membresias
    UNION ALL SELECT 'membresias', id, 'duracion_dias > 0', duracion_dias > 0 FROM membresias
    UNION ALL SELECT 'usuarios_membresias', id, 'fecha_fin > fecha_inicio', fecha_fin > fecha_inicio
        FROM usuarios_membresias
    UNION ALL SELECT 'horarios', id, 'cupo_max > 0', cupo_max > 0 FROM horarios
    UNION ALL SELECT 'horarios', id, 'hora_fin > hora_inicio', hora_fin > hora_inicio FROM horarios
    UNION ALL SELECT 'pagos', id, 'monto > 0', monto > 0 FROM pagos
    UNION ALL SELECT 'maquinas', id, 'precio > 0', precio > 0 FROM maquinas
)
SELECT DISTINCT table_name, id, rule FROM tests WHERE NOT holds
