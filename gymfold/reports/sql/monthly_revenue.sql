-- Money taken per branch and month, with the month before and the year to date.
WITH payments AS (SELECT DISTINCT * FROM pagos),
months AS (
    SELECT id_sede, date_trunc('month', fecha_pago)::DATE AS mes, count(*) AS pagos,
           sum(monto)::DECIMAL(20, 2) AS total
    FROM payments LEFT JOIN usuarios member ON member.id = id_usuario
    GROUP BY ALL
)
SELECT this.*, coalesce(previous.total, 0)::DECIMAL(20, 2) AS total_anterior,
       (sum(this.total) OVER (PARTITION BY this.id_sede, year(this.mes) ORDER BY this.mes))
           ::DECIMAL(20, 2) AS acumulado
FROM months this
LEFT JOIN months previous ON previous.id_sede IS NOT DISTINCT FROM this.id_sede
                         AND previous.mes = this.mes - INTERVAL 1 MONTH
