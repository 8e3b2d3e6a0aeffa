"""Table-level steps: bronze landing, silver builds, gold publishing, audit and the batch job."""
