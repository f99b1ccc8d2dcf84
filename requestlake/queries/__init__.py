"""Predefined queries and jobs over a folder of tables, each ``f(spark, folder) -> DataFrame``.

Those that write output use a new folder under ``spark.checkpoint.dir``. Most have a companion
``.sql`` file with an independent reference implementation that the tests compare against.
"""
