"""Models trained on the events and documents, each evaluated against a simple baseline."""
