"""Storage for scratch data, output tables and run reports on any Hadoop file system."""
