"""Click-log ingestion and score maintenance as log files arrive."""
