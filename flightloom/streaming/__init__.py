"""Structured Streaming jobs that incrementally update the batch outputs as data arrives."""
