"""Monthly traffic series and their forecasts."""
