"""Sources and sinks: Parquet star tables, headerless CSV text and the generator."""
