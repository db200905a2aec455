"""The data model: staging views, fact tables and incremental updates from a change feed."""
