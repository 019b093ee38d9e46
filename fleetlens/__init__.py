"""fleetlens: operational analytics over database-server telemetry, on Apache Spark.

Reports, audits and table jobs for a fleet of database servers: traces, captured
XML events, activity snapshots, performance counters, backup history, security
catalogs, and the table-maintenance and change-data work that goes with them.
Every job is a plain function from DataFrames to a DataFrame (or a writer that
returns what it wrote), built from the DataFrame, SQL and Structured Streaming
APIs so that Catalyst plans it and the cluster scales it.
"""

__version__ = "0.1.0"
