"""Jobs: each builds one report, worklist or fact table from source tables.

A job is a function ``name_job(spark, base, **params)`` that reads the source
extracts under ``base`` and returns a lazy DataFrame; the transformation it
wraps is also exposed as a plain ``DataFrame -> DataFrame`` function.
"""
