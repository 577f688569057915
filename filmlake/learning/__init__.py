"""Machine learning models trained on ratings, attributes, credits and tags."""
