"""The models, their refresh rules and the reports, as DataFrame jobs."""
