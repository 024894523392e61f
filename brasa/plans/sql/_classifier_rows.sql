crows AS (
  SELECT fire_id, brightness, frp, bright_t31, confidence, scan, track, mes, hora, estacao_enc, periodo_dia_enc,
         daynight_enc, nivel_risco
  FROM clean
  WHERE brightness IS NOT NULL AND frp IS NOT NULL AND bright_t31 IS NOT NULL AND confidence IS NOT NULL
    AND scan IS NOT NULL AND track IS NOT NULL AND mes IS NOT NULL AND hora IS NOT NULL AND estacao_enc IS NOT NULL
    AND periodo_dia_enc IS NOT NULL AND daynight_enc IS NOT NULL AND nivel_risco IS NOT NULL
), labels AS (
  SELECT nivel_risco, CAST(row_number() OVER (ORDER BY nivel_risco) - 1 AS INTEGER) AS label
  FROM (SELECT DISTINCT nivel_risco FROM crows)
)
