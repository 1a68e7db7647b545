"""Airport-level reports: traffic, the route network, summaries and models."""
