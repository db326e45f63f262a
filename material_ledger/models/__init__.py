"""Models for catalogue imputation and forecasting."""
