-- Rows that repeat the unique key of a row with a lower id.
WITH keyed (table_name, id, key_columns, first_id) AS (
    SELECT 'usuarios', id, 'correo', min(id) OVER (PARTITION BY correo)
    FROM usuarios WHERE correo IS NOT NULL
    UNION ALL
    SELECT 'trabajadores', id, 'correo', min(id) OVER (PARTITION BY correo)
    FROM trabajadores WHERE correo IS NOT NULL
    UNION ALL
    SELECT 'reserva_clases', id, 'id_usuario,id_horario',
           min(id) OVER (PARTITION BY id_usuario, id_horario)
    FROM reserva_clases WHERE id_usuario IS NOT NULL AND id_horario IS NOT NULL
)
SELECT * FROM keyed WHERE id > first_id
