"""External services, either replayed from a recorded log or called from the executors."""
