"""Sources and sinks for edges and distances: files, folders, stored tables and generators."""
