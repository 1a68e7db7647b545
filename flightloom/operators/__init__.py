"""Generic DataFrame transformations with no flight-specific logic."""
