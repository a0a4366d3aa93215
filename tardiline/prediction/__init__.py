"""Batch prediction of the delay gained on journeys, and backtesting against historical data."""
