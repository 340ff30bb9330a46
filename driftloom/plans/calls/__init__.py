"""Latency, traffic and ground truth of the calls in the prediction log."""
