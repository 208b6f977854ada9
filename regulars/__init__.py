"""Analyze product adoption and its predictors with Apache Spark."""
