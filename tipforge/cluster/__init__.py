"""Utilities for running jobs on a cluster: shared storage, size checks and task helpers."""
