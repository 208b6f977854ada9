"""Job entry points: functions of `(spark, data_dir)` that read a data folder, apply operators and return a DataFrame.

Jobs that write data take an `output` folder, which defaults to a new folder under
`spark.checkpoint.dir`. Every public function here is also a subcommand of `python -m regulars`.
"""
