"""Predictive models, trained only on months up to a forecast origin and evaluated on later months."""
