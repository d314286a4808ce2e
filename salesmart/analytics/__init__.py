"""Customer scoring and clustering, revenue forecasting, email components."""
