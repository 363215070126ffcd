"""Machine learning jobs: prediction, clustering, anomaly detection and recommendations."""
