"""Reading the telemetry and table data of a fleet from a folder of Parquet tables.

Each table lives at ``<folder>/<name>.parquet`` (a file or a directory of part
files). The declared schemas below are what the collectors agree to deliver; the
ingest jobs read raw drops with them so that a malformed file fails loudly
instead of silently widening a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the raw collector tables, in column order.
TRACE_EVENTS_DDL = (
    "event_sequence BIGINT, server_name STRING, trace_file STRING, event_class INT, "
    "database_id INT, database_name STRING, object_name STRING, file_name STRING, "
    "text_data STRING, login_name STRING, host_name STRING, application_name STRING, "
    "spid INT, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, duration_us BIGINT, "
    "cpu_ms BIGINT, reads BIGINT, writes BIGINT, row_count BIGINT, integer_data BIGINT, "
    "error INT, severity INT")

XEVENT_RECORDS_DDL = (
    "file_name STRING, file_offset BIGINT, server_name STRING, event_xml STRING")

PERF_COUNTER_SAMPLES_DDL = (
    "server_name STRING, object_name STRING, counter_name STRING, instance_name STRING, "
    "sample_ts TIMESTAMP_NTZ, value DOUBLE")

ACTIVITY_SNAPSHOTS_DDL = (
    "server_name STRING, sample_ts TIMESTAMP_NTZ, session_id INT, is_user_process INT, "
    "login_name STRING, host_name STRING, program_name STRING, client_net_address STRING, "
    "status STRING, command STRING, database_name STRING, blocking_session_id INT, "
    "wait_type STRING, wait_time_ms BIGINT, wait_resource STRING, lock_mode STRING, "
    "percent_complete DOUBLE, total_elapsed_ms BIGINT, estimated_completion_ms BIGINT, "
    "open_transaction_count INT, last_sql_text STRING")

PEOPLE_DDL = (
    "people_id BIGINT, fname STRING, lname STRING, address1 STRING, city STRING, "
    "state STRING, zip STRING, country STRING, phone STRING")

CHANGE_LOG_DDL = (
    "lsn BIGINT, txn_id BIGINT, site STRING, op STRING, committed BOOLEAN, "
    "commit_ts TIMESTAMP_NTZ, people_id BIGINT, fname STRING, lname STRING, "
    "address1 STRING, city STRING, state STRING, zip STRING, country STRING, phone STRING")

PEOPLE_COLUMNS = ["people_id", "fname", "lname", "address1", "city", "state", "zip",
                  "country", "phone"]

DECLARED = {
    "trace_events": TRACE_EVENTS_DDL,
    "xevent_records": XEVENT_RECORDS_DDL,
    "perf_counter_samples": PERF_COUNTER_SAMPLES_DDL,
    "activity_snapshots": ACTIVITY_SNAPSHOTS_DDL,
    "people": PEOPLE_DDL,
    "change_log": CHANGE_LOG_DDL,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder; declared tables are read with their schema."""
    reader = spark.read
    if name in DECLARED:
        reader = reader.schema(DECLARED[name])
    return reader.parquet(table_path(folder, name))
