"""Modelling jobs: forecasting, clustering, change point detection and load attribution."""
