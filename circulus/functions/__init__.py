"""Column expressions shared by the jobs: dates, text, pseudonyms, ratios, MARC."""
