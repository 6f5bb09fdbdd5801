"""Airline punctuality at scale on Spark.

Load and clean flight records, report delay totals and delay rates, build
feature vectors, and train, score and describe delay classifiers, all with
the DataFrame API, Spark SQL and `pyspark.ml`.
"""

__version__ = "0.1.0"
