"""Machine learning models: predictions, forecasts, segments, recommendations and review topics."""
