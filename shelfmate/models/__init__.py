"""Machine learning models. Each is saved to a directory during training and loaded from it for inference."""
