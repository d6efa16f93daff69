"""End-to-end batch jobs that write tables: the loads, the model build and the scheduled daily run."""
