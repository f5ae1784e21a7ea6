"""End-to-end batch jobs. Each takes paths, writes its output, and logs and returns its results."""
