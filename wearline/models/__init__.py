"""Training, persistence and inference for the remaining useful life (RUL) and failure models."""
