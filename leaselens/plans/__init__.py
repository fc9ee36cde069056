"""Assembled plans: the cleaned order fact, named reports and whole jobs."""
