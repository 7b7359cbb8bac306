"""Models trained on the clubs' history. A model that takes a cut-off uses no data after it."""
