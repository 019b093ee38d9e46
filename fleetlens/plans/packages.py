"""Reports over the event packages of each server: channels, keywords and replaced trace events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import like_ci
from fleetlens.sources.tables import read_table


def event_channels(objects: DataFrame) -> DataFrame:
    """Channel and, if it has one, keyword of every event that belongs to a channel.

    An event names both by number; the map that its column refers to gives the text.
    """
    columns = (objects.where(F.col("object_type") == "event")
                      .select("server_name", "package_name", F.col("name").alias("event_name"), "description",
                              F.explode("columns").alias("c"))
                      .where(F.col("c.name").isin("CHANNEL", "KEYWORD"))
                      .select("server_name", "package_name", "event_name", "description",
                              F.col("c.name").alias("kind"), F.col("c.type_package_name").alias("map_package"),
                              F.col("c.type_name").alias("map_name"), F.col("c.column_value").alias("map_key")))
    maps = (objects.where(F.col("object_type") == "map")
                   .select("server_name", F.col("package_name").alias("map_package"), F.col("name").alias("map_name"),
                           F.inline("map_values")))
    # A column name occurs once per event, so each maximum is over one value.
    return (columns.join(maps, ["server_name", "map_package", "map_name", "map_key"])
                   .groupBy("server_name", "package_name", "event_name", "description")
                   .agg(F.max(F.when(F.col("kind") == "CHANNEL", F.col("map_value"))).alias("channel"),
                        F.max(F.when(F.col("kind") == "KEYWORD", F.col("map_value"))).alias("keyword"))
                   .where(F.col("channel").isNotNull()))


EVENT_CHANNELS_SQL = """
WITH e AS (SELECT DISTINCT server_name, package_name, name AS event_name, description, unnest(columns) AS c
           FROM package_objects WHERE object_type = 'event'),
m AS (SELECT DISTINCT server_name, package_name, name AS map_name, unnest(map_values) AS v
      FROM package_objects WHERE object_type = 'map'),
named AS (SELECT e.server_name, e.package_name, event_name, description, c['name'] AS kind, v['map_value'] AS label
          FROM e JOIN m ON m.server_name = e.server_name AND m.package_name = c['type_package_name']
            AND map_name = c['type_name'] AND v['map_key'] = c['column_value'])
SELECT a.server_name, a.package_name, a.event_name, a.description, a.label AS channel, k.label AS keyword
FROM named a
LEFT JOIN named k ON k.kind = 'KEYWORD' AND k.server_name = a.server_name AND k.package_name = a.package_name
  AND k.event_name = a.event_name
WHERE a.kind = 'CHANNEL'
"""


def trace_event_mapping(objects: DataFrame, pattern: str | None = None) -> DataFrame:
    """The event and action that replace each trace event class and trace column of a server.

    ``pattern`` keeps the trace columns whose name matches it (LIKE, case ignored). A column that
    no action replaces has a null action.
    """
    classes = (objects.where(F.col("object_type") == "event")
                      .select("server_name", "package_name", F.col("name").alias("event_name"), F.inline("trace_classes"))
                      .select("server_name", "event_class", "class_name", "package_name", "event_name",
                              F.explode_outer("column_names").alias("trace_column")))
    if pattern is not None:
        classes = classes.where(like_ci("trace_column", pattern))
    actions = (objects.where(F.col("object_type") == "action")
                      .select("server_name", F.explode("trace_columns").alias("trace_column"),
                              F.col("name").alias("action_name")))
    return classes.join(actions, ["server_name", "trace_column"], "left").select(
        "server_name", "event_class", "class_name", "package_name", "event_name", "trace_column",
        "action_name").distinct()


TRACE_EVENT_MAPPING_SQL = """
WITH t AS (SELECT server_name, package_name, name AS event_name, unnest(trace_classes) AS t
           FROM package_objects WHERE object_type = 'event'),
c AS (SELECT server_name, t['event_class'] AS event_class, t['class_name'] AS class_name, package_name, event_name,
             unnest(t['column_names']) AS trace_column FROM t),
a AS (SELECT server_name, name AS action_name, unnest(trace_columns) AS trace_column
      FROM package_objects WHERE object_type = 'action')
SELECT DISTINCT c.server_name, event_class, class_name, package_name, event_name, c.trace_column, action_name
FROM c LEFT JOIN a ON a.server_name = c.server_name AND a.trace_column = c.trace_column
WHERE c.trace_column ILIKE '%completed%'
"""


# --------------------------------------------------------------------------- jobs over a folder

def run_event_channels(spark: SparkSession, folder: str) -> DataFrame:
    return event_channels(read_table(spark, folder, "package_objects"))


def run_trace_event_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return trace_event_mapping(read_table(spark, folder, "package_objects"), "%completed%")
