"""Every job and report as a function of ``(spark, data_dir)``, run against a snapshot of the lake.

Each function with an exact expected result has a matching ``*_SQL`` constant: an independent reference
implementation in DuckDB SQL that the tests compare against.
"""
