"""Structured Streaming jobs: transcripts and operation states kept up to date as data arrives."""
