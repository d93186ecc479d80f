"""Predefined runs of every job over a directory of captured tables.

Each function takes `(spark, data_dir)`, runs a job end to end in a new directory under
`spark.checkpoint.dir`, and returns its result. They also serve as usage examples for the library.
"""
