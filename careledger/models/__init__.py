"""Fitting, calibrating, scoring and explaining the visit-risk and claim-outcome classifiers."""
