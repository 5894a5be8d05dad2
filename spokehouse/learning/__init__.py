"""Models fitted to the station history, with MLlib or in closed form."""
