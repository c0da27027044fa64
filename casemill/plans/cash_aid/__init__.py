"""Pipelines for the county sheets of the cash-aid program, which has a basic and a state sub-program."""
