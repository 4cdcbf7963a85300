"""Reading landed tables, paging REST interfaces, and partitioned sinks."""
