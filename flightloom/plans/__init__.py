"""Batch jobs and reports, with one package per data domain."""
