"""Training, calibration, scoring and explainability for flight difficulty classifiers."""
