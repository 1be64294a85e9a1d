"""Forecasting and regression models, fitted and applied with Spark."""
