"""Fitted models that score transactions and cards."""
