"""Feature encoding, the stable split, models and their evaluation."""
