"""Anomaly detection for periods within a company's history and companies within the market."""
