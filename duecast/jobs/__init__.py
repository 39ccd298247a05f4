"""Job entry points. Each job takes a SparkSession and a data directory, and returns its main table.

Jobs that write tables accept an ``output_dir``. If it is omitted, they write to a temporary directory
under ``spark.checkpoint.dir`` that is removed when the application ends.
"""
