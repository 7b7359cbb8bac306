-- Number and value of the machines per branch and state.
SELECT id_sede, estado, branch.nombre AS sede, count(*) AS maquinas,
       coalesce(sum(precio), 0)::DECIMAL(20, 2) AS valor
FROM maquinas LEFT JOIN sedes branch ON branch.id = id_sede
GROUP BY ALL
