"""Built-in queries. Each takes a SparkSession and a fleet's input folder and returns a DataFrame.

Queries that publish data also take an ``output`` folder and return the data read back from it.
If ``output`` is omitted, they publish to temporary storage that lasts until the process exits.
"""
