"""Model fitting, validation and calibration on household survey data."""
