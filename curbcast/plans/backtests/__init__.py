"""Backtests of the forecasting models on the city's pickup zones."""
