"""cairn: Spark-native analytics for batch-job logs, sessions, windowed series,
Avro record files and bulk file transfer.

Every operator is a plain function from DataFrames to DataFrames, so it composes
with ``df.transform`` and is planned by Catalyst. ``cairn.plans`` holds the
end-to-end jobs that read a folder of Parquet tables.
"""

__version__ = "0.1.0"
