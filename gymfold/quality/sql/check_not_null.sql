-- Missing values in required columns.
WITH cells (table_name, id, column_name, missing) AS (
    SELECT 'sedes', id, 'nombre', nombre IS NULL FROM sedes
    UNION ALL SELECT 'sedes', id, 'direccion', direccion IS NULL FROM sedes
    UNION ALL SELECT 'clases', id, 'nombre', nombre IS NULL FROM clases
    UNION ALL SELECT 'membresias', id, 'nombre', nombre IS NULL FROM membresias
    UNION ALL SELECT 'membresias', id, 'precio', precio IS NULL FROM membresias
    UNION ALL SELECT 'membresias', id, 'duracion_dias', duracion_dias IS NULL FROM membresias
    UNION ALL SELECT 'metodos_pagos', id, 'nombre', nombre IS NULL FROM metodos_pagos
    UNION ALL SELECT 'usuarios', id, 'nombre', nombre IS NULL FROM usuarios
    UNION ALL SELECT 'usuarios', id, 'correo', correo IS NULL FROM usuarios
    UNION ALL SELECT 'usuarios', id, 'fecha_nacimiento', fecha_nacimiento IS NULL FROM usuarios
    UNION ALL SELECT 'usuarios', id, 'fecha_registro', fecha_registro IS NULL FROM usuarios
    UNION ALL SELECT 'trabajadores', id, 'nombre', nombre IS NULL FROM trabajadores
    UNION ALL SELECT 'trabajadores', id, 'correo', correo IS NULL FROM trabajadores
    UNION ALL SELECT 'usuarios_membresias', id, 'id_usuario', id_usuario IS NULL
        FROM usuarios_membresias
    UNION ALL SELECT 'usuarios_membresias', id, 'id_membresia', id_membresia IS NULL
        FROM usuarios_membresias
    UNION ALL SELECT 'usuarios_membresias', id, 'fecha_inicio', fecha_inicio IS NULL
        FROM usuarios_membresias
    UNION ALL SELECT 'usuarios_membresias', id, 'fecha_fin', fecha_fin IS NULL
        FROM usuarios_membresias
    UNION ALL SELECT 'horarios', id, 'fecha', fecha IS NULL FROM horarios
    UNION ALL SELECT 'horarios', id, 'hora_inicio', hora_inicio IS NULL FROM horarios
    UNION ALL SELECT 'horarios', id, 'hora_fin', hora_fin IS NULL FROM horarios
    UNION ALL SELECT 'horarios', id, 'cupo_max', cupo_max IS NULL FROM horarios
    UNION ALL SELECT 'reserva_clases', id, 'fecha_reserva', fecha_reserva IS NULL
        FROM reserva_clases
    UNION ALL SELECT 'pagos', id, 'monto', monto IS NULL FROM pagos
    UNION ALL SELECT 'pagos', id, 'fecha_pago', fecha_pago IS NULL FROM pagos
    UNION ALL SELECT 'maquinas', id, 'nombre', nombre IS NULL FROM maquinas
    UNION ALL SELECT 'maquinas', id, 'precio', precio IS NULL FROM maquinas
)
SELECT DISTINCT table_name, id, column_name FROM cells WHERE missing
