"""Jobs: each reads the tables of one folder and runs one operator chain.

Every job is a function ``(spark, tables_dir, **params) -> DataFrame``.
Jobs only read and compose; the work happens in ``shardflow.operators``.
"""
