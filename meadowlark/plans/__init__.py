"""The jobs, one module per workload: sales reports, employee curation, retail orders, sensor
readings, stone inventory merges, extract reconciliation and landed files."""
