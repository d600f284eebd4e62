"""DataFrame operators of the journey build and the reports around it."""
