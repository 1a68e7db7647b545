"""Writers that safely overwrite individual day partitions or files."""
