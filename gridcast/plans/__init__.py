"""The jobs: each module builds DataFrame plans from the input tables.

Functions named ``*_job`` take ``(spark, data_dir)``, read the input tables from
``data_dir``, run one job and return its result as a DataFrame.
"""
