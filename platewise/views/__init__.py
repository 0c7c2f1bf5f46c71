"""The ten analytical views that the hourly refresh publishes."""
