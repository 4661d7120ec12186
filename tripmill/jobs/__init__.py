"""Jobs that write and maintain stored tables."""
