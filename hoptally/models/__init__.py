"""Models that are trained on the click history and scored with Spark."""
