"""fieldledger: Spark jobs for a long-running small-mammal census and its weather stations.

The package curates field data at any scale with Spark's DataFrame, SQL and Structured
Streaming APIs:

* ``operators`` hold pure DataFrame transformations (checks, joins, rollups, corrections).
* ``functions`` hold Column expressions shared by the operators (code cleaning, calendars).
* ``sources`` read and write the file formats exchanged with field crews and other tools.
* ``plans`` chain operators into the capture and weather ingest jobs, with their writes.
* ``streaming`` runs the weather ingest and the sensor summaries as streaming queries.
* ``jobs`` exposes one function per named query, taking a session and a data folder.
"""

__version__ = "0.1.0"
