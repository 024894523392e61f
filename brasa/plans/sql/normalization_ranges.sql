SELECT * FROM (VALUES ('brightness', (SELECT b_lo FROM ranges), (SELECT b_hi FROM ranges)),
  ('frp', (SELECT f_lo FROM ranges), (SELECT f_hi FROM ranges)),
  ('bright_t31', (SELECT t_lo FROM ranges), (SELECT t_hi FROM ranges)),
  ('confidence', (SELECT c_lo FROM ranges), (SELECT c_hi FROM ranges)),
  ('latitude', (SELECT la_lo FROM ranges), (SELECT la_hi FROM ranges)),
  ('longitude', (SELECT lo_lo FROM ranges), (SELECT lo_hi FROM ranges))) t(column_name, min_value, max_value)
