"""Data-parallel training and scoring of multi-output regression models."""
