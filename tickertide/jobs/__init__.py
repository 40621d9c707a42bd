"""Scheduled batch jobs. Dates, inputs and targets are arguments; no job reads the system clock."""
