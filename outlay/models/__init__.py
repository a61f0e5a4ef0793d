"""Statistical models over the ledger: peer groups, effects, forecasts and anomaly scores."""
