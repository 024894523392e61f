{include:_partner_base},
pt AS (
  SELECT p.*,
         regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}Z?)?') AS ok,
         regexp_extract(datetime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?)?$', 1) AS dpart,
         regexp_extract(datetime, '^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})Z?)?$', 2) AS tpart
  FROM pfilled p
), pd AS (
  SELECT *,
         CASE WHEN ok AND regexp_full_match(dpart, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(dpart, '%Y-%m-%d') AS DATE) END AS d,
         CASE WHEN ok THEN try_strptime(dpart || ' ' || CASE WHEN tpart = '' THEN '00:00:00' ELSE tpart END, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM pt
), pf AS (
  SELECT pd.*, CAST(month(d) AS INTEGER) AS mes, CAST(year(d) AS INTEGER) AS ano,
         CAST(isodow(d) - 1 AS INTEGER) AS dia_semana,
         CASE WHEN month(d) IN (12, 1, 2) THEN 'Verão' WHEN month(d) IN (3, 4, 5) THEN 'Outono'
              WHEN month(d) IN (6, 7, 8) THEN 'Inverno' ELSE 'Primavera' END AS estacao,
         CASE WHEN frp >= cuts.cut_high THEN 'Alto' WHEN frp >= cuts.cut_low THEN 'Médio' ELSE 'Baixo' END AS nivel_risco
  FROM pd CROSS JOIN cuts
), numbered AS (
  SELECT row_number() OVER () AS row_no, *, CAST(ts AS DATE) AS day FROM pf
), near AS (
  SELECT n.row_no, c.fire_id,
         2 * 6371.0088 * asin(sqrt(least(1, pow(sin(radians(c.latitude - n.latitude) / 2), 2)
           + cos(radians(n.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - n.longitude) / 2), 2)))) AS distance_km
  FROM numbered n JOIN clean c ON c.acq_date = n.day AND abs(c.latitude - n.latitude) < 0.046
), nearest AS (
  SELECT row_no, fire_id, distance_km FROM near WHERE distance_km <= 5
  QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance_km, fire_id) = 1
), linked AS (
  SELECT n.* EXCLUDE (d), n.day AS d, nearest.fire_id, nearest.distance_km FROM numbered n LEFT JOIN nearest USING (row_no)
)
