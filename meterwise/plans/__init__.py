"""Jobs: operators composed end to end, reading and writing lake tables.

Every job takes the Spark session and the folder holding its input tables
(``<folder>/<table>.parquet``); keyword arguments carry the job's settings.
"""
