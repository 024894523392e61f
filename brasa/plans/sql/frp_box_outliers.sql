WITH v AS (SELECT fire_id, nivel_risco, frp FROM clean WHERE frp IS NOT NULL),
q AS (SELECT nivel_risco, quantile_cont(frp, 0.25) AS q1, quantile_cont(frp, 0.75) AS q3 FROM v GROUP BY nivel_risco),
w AS (SELECT q.nivel_risco, min(v.frp) FILTER (WHERE v.frp >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lo,
             max(v.frp) FILTER (WHERE v.frp <= q.q3 + 1.5 * (q.q3 - q.q1)) AS hi
      FROM v JOIN q USING (nivel_risco) GROUP BY q.nivel_risco)
SELECT v.fire_id, v.nivel_risco, v.frp, CASE WHEN v.frp < w.lo THEN 'low' ELSE 'high' END AS side
FROM v JOIN w USING (nivel_risco) WHERE v.frp < w.lo OR v.frp > w.hi
