-- Ids that are null or occur more than once.
WITH ids (table_name, id) AS (
    SELECT 'sedes', id FROM sedes
    UNION ALL SELECT 'clases', id FROM clases
    UNION ALL SELECT 'membresias', id FROM membresias
    UNION ALL SELECT 'metodos_pagos', id FROM metodos_pagos
    UNION ALL SELECT 'usuarios', id FROM usuarios
    UNION ALL SELECT 'trabajadores', id FROM trabajadores
    UNION ALL SELECT 'usuarios_membresias', id FROM usuarios_membresias
    UNION ALL SELECT 'horarios', id FROM horarios
    UNION ALL SELECT 'reserva_clases', id FROM reserva_clases
    UNION ALL SELECT 'pagos', id FROM pagos
    UNION ALL SELECT 'maquinas', id FROM maquinas
)
SELECT table_name, id, count(*) AS filas FROM ids GROUP BY ALL HAVING filas > 1 OR id IS NULL
