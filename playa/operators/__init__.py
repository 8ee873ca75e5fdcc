"""Generic DataFrame operators with no drought- or weather-specific logic."""
