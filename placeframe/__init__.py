"""placeframe: a PySpark gazetteer (place directory) builder.

Reads decoded map-extract entities and place documents, classifies tagged
nodes into places with ordered tag styles, flattens place documents into
records, answers catalog requests, and writes validated tables, all as
DataFrame -> DataFrame functions that run on a Spark cluster.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
