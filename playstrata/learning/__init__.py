"""Machine learning models trained on playlists. Predictive models are evaluated on held-out data."""
