SELECT fire_id, acq_date AS acq_date_text, CASE WHEN regexp_full_match(acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(acq_date, '%Y-%m-%d') AS DATE) END AS acq_date FROM imputed
