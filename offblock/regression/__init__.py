"""Linear regression of arrival delay on explanatory variables, with diagnostics."""
