WITH {include:_scored_confusion}
SELECT model_id, actual, predicted, n FROM conf
