"""Warehouse tables and the high-water marks that track their load progress."""
