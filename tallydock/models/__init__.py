"""Models trained on warehouse data: forecasting, imputation, matching and anomaly scoring."""
