"""General DataFrame operators used by the shipping jobs."""
