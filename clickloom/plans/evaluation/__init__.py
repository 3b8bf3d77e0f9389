"""Jobs that evaluate predictions and inspect saved models."""
