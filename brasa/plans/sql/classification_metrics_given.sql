WITH {include:_scored_confusion}
SELECT model_id, CAST(n AS BIGINT) AS n, accuracy, precision, recall, f1_score FROM summ
