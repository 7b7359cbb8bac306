-- Payments, payers and amounts per day and payment method.
WITH payments AS (SELECT DISTINCT * FROM pagos)
SELECT fecha_pago::DATE AS dia, method.nombre AS metodo, count(*) AS pagos,
       count(DISTINCT id_usuario) AS pagadores,
       sum(greatest(monto, 0))::DECIMAL(20, 2) AS cobrado,
       sum(least(monto, 0))::DECIMAL(20, 2) AS devuelto
FROM payments LEFT JOIN metodos_pagos method ON method.id = metodo_pago
GROUP BY ALL
