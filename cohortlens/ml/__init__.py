"""Dropout-model training on the former-applicant extract: features, splits, samplers, models."""
