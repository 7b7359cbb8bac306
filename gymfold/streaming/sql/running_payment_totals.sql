-- Every payer's payments once all have arrived.
WITH payments AS (SELECT DISTINCT * FROM pagos)
SELECT id_usuario, count(*) AS pagos, sum(monto)::DECIMAL(20, 2) AS total_pagado,
       max(fecha_pago) AS ultimo_pago
FROM payments
WHERE id_usuario IS NOT NULL
GROUP BY id_usuario
