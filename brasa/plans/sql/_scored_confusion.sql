latest AS (
  SELECT model_id, fire_id, predicted_risk AS predicted FROM risk_scores
  QUALIFY row_number() OVER (PARTITION BY model_id, fire_id ORDER BY scored_at DESC, predicted_risk DESC) = 1
), pairs AS (
  SELECT l.model_id, l.fire_id, c.nivel_risco AS actual, l.predicted FROM latest l JOIN clean c USING (fire_id)
), counts AS (
  SELECT model_id, actual, predicted, count(*) AS n FROM pairs GROUP BY model_id, actual, predicted
), classes AS (
  SELECT model_id, actual AS c FROM counts UNION SELECT model_id, predicted FROM counts
), conf AS (
  SELECT a.model_id, a.c AS actual, p.c AS predicted, CAST(coalesce(k.n, 0) AS BIGINT) AS n
  FROM classes a JOIN classes p ON a.model_id = p.model_id
  LEFT JOIN counts k ON k.model_id = a.model_id AND k.actual = a.c AND k.predicted = p.c
), pc AS (
  SELECT s.model_id, s.c, s.support, s.tp, pr.n_pred,
         CASE WHEN pr.n_pred = 0 THEN 0.0 ELSE s.tp / pr.n_pred END AS precision,
         CASE WHEN s.support = 0 THEN 0.0 ELSE s.tp / s.support END AS recall
  FROM (SELECT model_id, actual AS c, sum(n) AS support, sum(CASE WHEN actual = predicted THEN n ELSE 0 END) AS tp
        FROM conf GROUP BY model_id, actual) s
  JOIN (SELECT model_id, predicted AS c, sum(n) AS n_pred FROM conf GROUP BY model_id, predicted) pr
    ON pr.model_id = s.model_id AND pr.c = s.c
), pcf AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1_score FROM pc
), summ AS (
  SELECT model_id, sum(support) AS n, sum(tp) / sum(support) AS accuracy,
         sum(support * precision) / sum(support) AS precision, sum(support * recall) / sum(support) AS recall,
         sum(support * f1_score) / sum(support) AS f1_score
  FROM pcf GROUP BY model_id
)
