-- Texts that are longer than their column allows.
WITH texts (table_name, id, column_name, content, max_length) AS (
    SELECT 'sedes', id, 'nombre', nombre, 100 FROM sedes
    UNION ALL SELECT 'sedes', id, 'telefono', telefono, 15 FROM sedes
    UNION ALL SELECT 'clases', id, 'nombre', nombre, 100 FROM clases
    UNION ALL SELECT 'membresias', id, 'nombre', nombre, 100 FROM membresias
    UNION ALL SELECT 'metodos_pagos', id, 'nombre', nombre, 100 FROM metodos_pagos
    UNION ALL SELECT 'usuarios', id, 'nombre', nombre, 100 FROM usuarios
    UNION ALL SELECT 'usuarios', id, 'correo', correo, 100 FROM usuarios
    UNION ALL SELECT 'usuarios', id, 'telefono', telefono, 15 FROM usuarios
    UNION ALL SELECT 'trabajadores', id, 'nombre', nombre, 100 FROM trabajadores
    UNION ALL SELECT 'trabajadores', id, 'correo', correo, 100 FROM trabajadores
    UNION ALL SELECT 'trabajadores', id, 'telefono', telefono, 15 FROM trabajadores
    UNION ALL SELECT 'maquinas', id, 'nombre', nombre, 100 FROM maquinas
)
SELECT table_name, id, column_name, length(rtrim(content, ' '))::INT AS found_length, max_length
FROM texts
WHERE found_length > max_length
