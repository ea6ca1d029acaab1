"""Sources and sinks: JSON log lines, Avro container files, remote file stores."""
