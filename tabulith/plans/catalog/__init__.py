"""Jobs for an app store catalogue stored as nested documents."""
