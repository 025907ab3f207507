"""Spark ML models for prediction, segmentation and topic modelling on order data."""
