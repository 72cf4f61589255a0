"""Feature tables and MLlib models for predictive maintenance."""
