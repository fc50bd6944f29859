"""Entity resolution for free-text doctor names and duplicate patient records."""
