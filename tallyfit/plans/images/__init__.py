"""Image processing jobs. Each image is stored as a single pixel array."""
