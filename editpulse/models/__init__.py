"""Models that are trained on the archive, saved, and then used for scoring."""
