WITH {include:_scored_confusion}
SELECT model_id, c AS row_label, precision, recall, f1_score, CAST(support AS BIGINT) AS support FROM pcf
UNION ALL
SELECT model_id, 'accuracy', NULL, NULL, accuracy, CAST(n AS BIGINT) FROM summ
UNION ALL
SELECT model_id, 'macro avg', avg(precision), avg(recall), avg(f1_score), CAST(sum(support) AS BIGINT) FROM pcf GROUP BY model_id
UNION ALL
SELECT model_id, 'weighted avg', precision, recall, f1_score, CAST(n AS BIGINT) FROM summ
