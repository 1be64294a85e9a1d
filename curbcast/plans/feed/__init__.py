"""Jobs that process the hourly time series feed from other markets, for any number of series."""
