"""Machine learning on warehouse data: risk scoring, forecasting, work patterns and anomalies."""
