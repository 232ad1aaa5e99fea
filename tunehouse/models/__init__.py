"""Models built on listening data: the artist graph, artist and listener similarity, and predictions."""
