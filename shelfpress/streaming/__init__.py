"""Structured Streaming jobs that incrementally update output tables as captures and files arrive."""
