"""Models trained on the timeline for prediction, rating, clustering and anomaly detection."""
