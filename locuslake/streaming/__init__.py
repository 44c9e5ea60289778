"""Structured Streaming jobs that keep tables up to date as a release's files arrive."""
