"""Summit attempt and weather analytics: statistics, anomaly detection and success prediction."""
