WITH {include:_classifier_rows},
cls AS (SELECT nivel_risco, count(*) AS nc FROM crows GROUP BY nivel_risco),
tot AS (SELECT sum(nc) AS n, CAST(ceil(sum(nc) * 2 / 10.0) AS BIGINT) AS t FROM cls),
base AS (SELECT c.nivel_risco, c.nc, (t.t * c.nc) // t.n AS q0, (t.t * c.nc) % t.n AS rem, t.t FROM cls c, tot t),
ranked AS (SELECT *, row_number() OVER (ORDER BY rem DESC, nivel_risco) AS rr,
                  t - sum(q0) OVER () AS left_over FROM base),
quota AS (SELECT nivel_risco, q0 + CASE WHEN rr <= left_over THEN 1 ELSE 0 END AS q FROM ranked),
r AS (SELECT fire_id, nivel_risco,
             row_number() OVER (PARTITION BY nivel_risco ORDER BY md5(concat('42:split:', CAST(fire_id AS VARCHAR))), fire_id) AS rk
      FROM crows)
SELECT r.fire_id, r.nivel_risco, CASE WHEN r.rk <= q.q THEN 'test' ELSE 'train' END AS split
FROM r JOIN quota q USING (nivel_risco)
