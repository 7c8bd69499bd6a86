"""End-to-end jobs: the recall jobs, the scheduled run, and reports over a snapshot."""
