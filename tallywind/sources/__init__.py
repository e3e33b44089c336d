"""Raw feed readers and Parquet table writers for any file system that Spark supports."""
