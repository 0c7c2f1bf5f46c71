"""Forecasting and machine learning models.

A model with a ``cutoff`` trains only on data before that date, and returns its predictions alongside
the subsequent actuals. Use a past cutoff for a backtest, or today's date for a live forecast.
"""
