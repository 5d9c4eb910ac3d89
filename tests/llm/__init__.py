"""Tests for the training-data operators. All texts, pages and credentials are synthetic."""
