SELECT column_name, code, value FROM dictionary
