"""tidemark: incremental change-log and trip-log analytics on Spark.

The package turns message logs (Kafka-shaped DataFrames: key, value, topic,
partition, offset, timestamp) into layered tables:

* change capture: a bronze table of parsed change envelopes and silver
  tables holding the current state of each mirrored source table, with
  columns that grow as the source gains fields;
* trips: bronze trip records, refined silver trips enriched with zone
  names, and an hourly gold summary;
* health: run-by-run monitoring of the change mirror with alerts.

Everything is expressed with DataFrame operations so that Catalyst plans
the work and it runs distributed.  Submodules:

``functions``  column expressions (JSON images, decimals, time)
``operators``  DataFrame -> DataFrame building blocks
``sources``    readers and writers (logs, tables, source databases)
``plans``      end-to-end jobs over a folder of input tables
``streaming``  Structured Streaming ingestion and refinement
"""

__version__ = "0.1.0"
