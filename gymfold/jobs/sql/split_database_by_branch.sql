WITH RECURSIVE claimed(table_name, id, id_sede) AS (
    SELECT 'sedes', id, id FROM sedes
    UNION SELECT 'clases', id, NULL FROM clases
    UNION SELECT 'membresias', id, NULL FROM membresias
    UNION SELECT 'metodos_pagos', id, NULL FROM metodos_pagos
    UNION SELECT 'usuarios', id, id_sede FROM usuarios
    UNION SELECT 'trabajadores', id, id_sede FROM trabajadores
    UNION SELECT 'horarios', id, id_sede FROM horarios
    UNION SELECT 'maquinas', id, id_sede FROM maquinas
    UNION SELECT 'usuarios_membresias', s.id, u.id_sede
          FROM usuarios_membresias s LEFT JOIN usuarios u ON u.id = s.id_usuario
    UNION SELECT 'pagos', p.id, u.id_sede FROM pagos p LEFT JOIN usuarios u ON u.id = p.id_usuario
    UNION SELECT 'reserva_clases', r.id, h.id_sede
          FROM reserva_clases r LEFT JOIN horarios h ON h.id = r.id_horario
), owned AS (
    SELECT table_name, c.id, s.id AS id_sede FROM claimed c LEFT JOIN sedes s ON s.id = c.id_sede
), links(table_name, id, parent, parent_id) AS (
    SELECT 'usuarios', id, 'sedes', id_sede FROM usuarios
    UNION SELECT 'trabajadores', id, 'sedes', id_sede FROM trabajadores
    UNION SELECT 'maquinas', id, 'sedes', id_sede FROM maquinas
    UNION SELECT 'horarios', id, unnest(['sedes', 'clases', 'trabajadores']),
                 unnest([id_sede, id_clase, id_trabajador]) FROM horarios
    UNION SELECT 'usuarios_membresias', id, unnest(['usuarios', 'membresias']),
                 unnest([id_usuario, id_membresia]) FROM usuarios_membresias
    UNION SELECT 'pagos', id, unnest(['usuarios', 'metodos_pagos']),
                 unnest([id_usuario, metodo_pago]) FROM pagos
    UNION SELECT 'reserva_clases', id, unnest(['usuarios', 'horarios']),
                 unnest([id_usuario, id_horario]) FROM reserva_clases
), held AS (
    FROM owned
    UNION SELECT parent, parent_id, id_sede FROM held JOIN links USING (table_name, id)
)
SELECT held.id_sede, table_name,
       count(*) FILTER (held.id_sede IS NOT DISTINCT FROM owned.id_sede) AS propias,
       count(*) - propias AS prestadas,
       sum(id)::DECIMAL(38, 0) AS suma_ids
FROM held JOIN owned USING (table_name, id)
GROUP BY held.id_sede, table_name
