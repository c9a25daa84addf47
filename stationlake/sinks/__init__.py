"""Outputs to systems outside the lake: time-series database line export and delivery."""
