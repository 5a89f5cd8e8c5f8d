"""End-to-end jobs.

Each public job takes a SparkSession and the folder of input tables (see
:class:`tidemark.sources.inputs.InputTables`) and returns a DataFrame.  Jobs
that store tables write them to a fresh folder under the shared folder
named by ``spark.checkpoint.dir`` and return what they read back.
"""
