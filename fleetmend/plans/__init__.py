"""Job definitions. Each job takes a SparkSession and the fleet data and returns a DataFrame.

``data`` is a directory of input tables, a mapping from table names to sources or DataFrames, or an
``Inputs`` instance, which can also set the label rule. Jobs that write output also take ``out``,
the output directory. If it is omitted, they use a scratch directory that exists for the lifetime
of the application.
"""
