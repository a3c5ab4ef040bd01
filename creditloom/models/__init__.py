"""Training, explainability, persistence and scoring for first-payment default classifiers."""
