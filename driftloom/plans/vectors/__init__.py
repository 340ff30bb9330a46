"""Feature vectors, images and sparse matrices."""
