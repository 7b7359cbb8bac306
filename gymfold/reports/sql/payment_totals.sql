-- Lifetime total paid by every member.
WITH payments AS (SELECT DISTINCT * FROM pagos)
SELECT member.id, member.nombre,
       try_cast(coalesce(sum(monto), 0) AS DECIMAL(10, 2)) AS total_pagado,
       abs(coalesce(sum(monto), 0)) >= 100000000 AS desborde
FROM usuarios member
LEFT JOIN payments ON payments.id_usuario = member.id
GROUP BY member.id, member.nombre
