"""Jobs that read a delivery folder and compose operators into reports, models and refreshes."""
