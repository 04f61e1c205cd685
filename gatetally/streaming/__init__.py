"""Long-running streaming jobs that consume a topic. Each job is configured through its fields."""
