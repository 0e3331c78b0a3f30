"""Ingest, profile, load and analyse retail invoice lines with Apache Spark.

``functions``  column expressions for parsing raw text, dates and amounts
``operators``  DataFrame-to-DataFrame transformations
``sources``    readers and writers for workbooks, CSV files and partitioned tables
``jobs``       batch jobs that write to a landing zone or a table
``streaming``  streaming jobs that update tables incrementally
``models``     forecasts, scores, segments and recommendations
``plans``      named queries over a directory of Parquet tables
``cli``        the command-line interface
"""

__version__ = "0.1.0"
