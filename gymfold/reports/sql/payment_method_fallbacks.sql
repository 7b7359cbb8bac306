-- How each method name sent with a registration resolves.
SELECT metodo_pago AS enviado,
       coalesce(min(id),
                (SELECT min(id) FROM metodos_pagos WHERE nombre = 'Efectivo')) AS id_metodo,
       min(id) IS NULL AS por_defecto, count(DISTINCT seq) AS solicitudes
FROM solicitudes LEFT JOIN metodos_pagos method ON method.nombre = metodo_pago
WHERE tipo = 'alta'
GROUP BY metodo_pago
