"""Sources: raw Parquet tables, the feed loader's response log, and a
key-range REST source."""
