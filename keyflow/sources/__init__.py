"""Topic sources and sinks: landed Parquet dumps, topic folders and Kafka."""
