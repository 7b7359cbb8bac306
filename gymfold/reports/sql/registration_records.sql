-- The values that each successful registration stores.
WITH requests AS (
    SELECT DISTINCT *, left(correo, 100) AS email FROM solicitudes WHERE tipo = 'alta'
),
successes AS (
    SELECT * FROM requests
    WHERE length(rtrim(nombre, ' ')) <= 100 AND length(rtrim(correo, ' ')) <= 100
      AND coalesce(length(rtrim(telefono, ' ')), 0) <= 15 AND fecha_nacimiento IS NOT NULL
      AND (id_sede IS NULL OR id_sede IN (SELECT id FROM sedes))
      AND id_membresia IN (SELECT id FROM membresias)
      AND NOT EXISTS (FROM usuarios WHERE usuarios.correo = email)
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq) = 1
)
SELECT seq, left(successes.nombre, 100) AS nombre, email AS correo, id_sede,
       left(telefono, 15) AS telefono, fecha_nacimiento, momento::DATE AS fecha_registro,
       id_membresia, momento::DATE AS fecha_inicio, momento::DATE + duracion_dias AS fecha_fin,
       precio AS monto, momento::DATE::TIMESTAMP AS fecha_pago,
       coalesce((SELECT min(id) FROM metodos_pagos WHERE nombre = successes.metodo_pago),
                (SELECT min(id) FROM metodos_pagos WHERE nombre = 'Efectivo')) AS metodo_pago
FROM successes JOIN membresias plan ON plan.id = id_membresia
