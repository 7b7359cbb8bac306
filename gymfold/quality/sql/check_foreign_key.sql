-- Foreign keys that name no row.
WITH links (table_name, id, column_name, missing_id, parent) AS (
    SELECT 'usuarios', id, 'id_sede', id_sede, 'sedes' FROM usuarios
    UNION ALL SELECT 'trabajadores', id, 'id_sede', id_sede, 'sedes' FROM trabajadores
    UNION ALL SELECT 'trabajadores', id, 'id_rol', id_rol, 'codes' FROM trabajadores
    UNION ALL SELECT 'usuarios_membresias', id, 'id_usuario', id_usuario, 'usuarios'
        FROM usuarios_membresias
    UNION ALL SELECT 'usuarios_membresias', id, 'id_membresia', id_membresia, 'membresias'
        FROM usuarios_membresias
    UNION ALL SELECT 'horarios', id, 'id_sede', id_sede, 'sedes' FROM horarios
    UNION ALL SELECT 'horarios', id, 'id_clase', id_clase, 'clases' FROM horarios
    UNION ALL SELECT 'horarios', id, 'id_trabajador', id_trabajador, 'trabajadores' FROM horarios
    UNION ALL SELECT 'reserva_clases', id, 'id_usuario', id_usuario, 'usuarios' FROM reserva_clases
    UNION ALL SELECT 'reserva_clases', id, 'id_horario', id_horario, 'horarios' FROM reserva_clases
    UNION ALL SELECT 'pagos', id, 'id_usuario', id_usuario, 'usuarios' FROM pagos
    UNION ALL SELECT 'pagos', id, 'metodo_pago', metodo_pago, 'metodos_pagos' FROM pagos
    UNION ALL SELECT 'maquinas', id, 'id_sede', id_sede, 'sedes' FROM maquinas
    UNION ALL SELECT 'maquinas', id, 'estado', estado, 'codes' FROM maquinas
),
parents (parent, missing_id) AS (
    SELECT 'sedes', id FROM sedes
    UNION ALL SELECT 'clases', id FROM clases
    UNION ALL SELECT 'membresias', id FROM membresias
    UNION ALL SELECT 'metodos_pagos', id FROM metodos_pagos
    UNION ALL SELECT 'usuarios', id FROM usuarios
    UNION ALL SELECT 'trabajadores', id FROM trabajadores
    UNION ALL SELECT 'horarios', id FROM horarios
    UNION ALL SELECT 'codes', unnest([1, 2, 3, 4, 5])
)
SELECT DISTINCT table_name, id, column_name, missing_id
FROM links ANTI JOIN parents USING (parent, missing_id)
WHERE missing_id IS NOT NULL
