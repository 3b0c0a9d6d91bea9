"""Reports and jobs composed from the operators, one function per job.

Each job has a pure form over DataFrames and a ``*_job(spark, folder)`` form that reads the tables of
a data folder and applies the default parameters.
"""
