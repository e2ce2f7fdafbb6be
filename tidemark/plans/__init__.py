"""Jobs and reports, organized into one package per domain.

Streaming plans take a `Job` and their input streams; batch jobs take DataFrames and an output path.
Each package also defines queries: functions of `(spark, data_dir)` that run a plan or report on the
recorded data in `data_dir` and return the result. Its `sql` module defines the expected results.
"""
