"""Business rule pipelines whose stages are built lazily and shared between consumers."""
