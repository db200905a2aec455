"""Structured Streaming jobs that keep stored tables current between monthly refreshes."""
