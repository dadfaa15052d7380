"""Load, search, update and model nested weather reports from ships and platforms."""
