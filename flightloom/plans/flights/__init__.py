"""Flight-level jobs: extracts, late-arriving updates, status history, delays and risk."""
