"""Distributed training, scoring and selection of regression and classification models."""
