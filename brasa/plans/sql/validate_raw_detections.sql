SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN acq_date IS NULL OR NOT regexp_full_match(acq_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(acq_date, '%Y-%m-%d') IS NULL THEN 'bad_date' END,
    CASE WHEN acq_time IS NULL OR acq_time < 0 OR acq_time > 2359 OR acq_time % 100 > 59 THEN 'bad_time' END,
    CASE WHEN latitude < -90 OR latitude > 90 THEN 'bad_latitude' END,
    CASE WHEN longitude < -180 OR longitude > 180 THEN 'bad_longitude' END,
    CASE WHEN confidence IS NULL OR confidence < 0 OR confidence > 100 THEN 'bad_confidence' END,
    CASE WHEN daynight IS NULL OR daynight NOT IN ('D', 'N') THEN 'bad_daynight' END,
    CASE WHEN satellite IS NULL OR satellite NOT IN ('Terra', 'Aqua', 'T', 'A') THEN 'bad_satellite' END,
    CASE WHEN brightness IS NULL OR brightness < 0 OR bright_t31 IS NULL OR bright_t31 < 0 OR frp IS NULL OR frp < 0 THEN 'bad_measure' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM raw
) WHERE len(reasons) > 0
