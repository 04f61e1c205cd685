"""Scheduled jobs that maintain stored tables. Each job's fields are its settings."""
