"""Writers for configured file sinks, dead-letter records and Parquet tables updated in place."""
