"""End-to-end jobs. Each reads its inputs, writes to an output directory and returns its result."""
