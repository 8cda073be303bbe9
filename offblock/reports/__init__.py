"""Reports on routes, cancellations, delays and their trends."""
