"""Reports on cardholders and their activity."""
