"""Jobs that train classification, regression, clustering and forecasting models on historical data."""
