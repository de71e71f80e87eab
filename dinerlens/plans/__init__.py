"""End-to-end jobs over a warehouse root: read inputs, run operators, write outputs."""
