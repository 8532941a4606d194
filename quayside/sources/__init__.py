"""Reading the landed tables and streams, and writing the job outputs."""
