"""Machine learning models. Each is trained, saved and evaluated, and inference uses the saved model."""
