"""End-to-end jobs. Each reads from a source directory, writes to an output directory and produces a run report."""
