-- Total paid and membership state of every id in the request log.
WITH payments AS (SELECT DISTINCT * FROM pagos),
requesters AS (
    SELECT DISTINCT id_usuario AS requester,
           (SELECT max(fecha_fin) FROM usuarios_membresias held
            WHERE held.id_usuario = solicitudes.id_usuario) AS expiry
    FROM solicitudes
)
SELECT requester AS id_usuario,
       try_cast((SELECT coalesce(sum(monto), 0) FROM payments WHERE payments.id_usuario = requester)
                AS DECIMAL(10, 2)) AS total_pagado,
       CASE WHEN expiry IS NULL THEN 'SIN MEMBRESIA'
            WHEN expiry < DATE '2025-05-31' THEN 'VENCIDA'
            WHEN expiry < DATE '2025-06-30' THEN 'A PUNTO DE VENCER'
            ELSE 'VIGENTE' END AS estado_membresia
FROM requesters
