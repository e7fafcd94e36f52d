"""Models that train on the feature panel, save an artifact and score from that artifact."""
