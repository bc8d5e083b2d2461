"""Batch jobs for table maintenance. Each is safe to rerun after a failure."""
