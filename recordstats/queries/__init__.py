"""The jobs as functions of ``(spark, folder)``, where ``folder`` holds the
line tables (``text_lines``, ``flight_lines``, ``weather_lines``) and the
lookup lists (``airports``, ``stations``) as Parquet.

Beside each function is SQL in the DuckDB dialect (over views named
after the tables) where the result can be stated exactly.
"""
