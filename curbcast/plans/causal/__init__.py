"""Causal estimates of the price change's effect on demand, with robustness checks."""
