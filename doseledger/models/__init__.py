"""Models for trends, peers, forecasts, risk and imputation. Results are deterministic."""
