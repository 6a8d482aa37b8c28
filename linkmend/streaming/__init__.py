"""Structured Streaming versions of the catalog, crawl counts, vote and mapping jobs."""
