"""Models fitted to the bars: forecasts, clusters, regimes and anomaly scores."""
