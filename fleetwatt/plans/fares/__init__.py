"""Fare card validations (taps) and the passenger demand derived from them."""
