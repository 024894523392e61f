"""Column expressions shared by the jobs: parsing, calendar, time of day, risk."""
