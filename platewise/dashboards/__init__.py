"""Datasets for the executive, sales, operations, menu and customer dashboards."""
