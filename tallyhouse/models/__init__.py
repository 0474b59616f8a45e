"""Models trained on the journal: risk scoring, segmentation, forecasting and anomaly detection."""
