"""Predictive models evaluated on holdout data, plus segmentation and anomaly scoring."""
