"""Build, publish and audit the daily flight status mart."""
