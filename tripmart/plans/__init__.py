"""Jobs and pipelines: the warehouse, the daily load and batch jobs over data folders."""
