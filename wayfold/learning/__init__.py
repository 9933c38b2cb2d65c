"""Models trained on shortest path distances."""
