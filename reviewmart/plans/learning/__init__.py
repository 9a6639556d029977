"""Models trained on reviews: outcome prediction, recommendation, clustering and forecasting."""
