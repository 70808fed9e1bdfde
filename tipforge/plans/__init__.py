"""Pipeline stages, jobs and settings for turning raw files into reports and models."""
