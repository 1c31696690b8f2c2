"""Structured Streaming: incremental order loads and reports kept up to date."""
