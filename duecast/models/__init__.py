"""Training, selection, evaluation, registration and scoring of collection models."""
