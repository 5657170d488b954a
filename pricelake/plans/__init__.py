"""Plans over a folder of landed tables: jobs, sinks, catalog and query entry points.

Functions named after a query take ``(spark, root)``, where ``root`` is the
folder holding ``price_history.parquet`` and the other landed tables.
"""
