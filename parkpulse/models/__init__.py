"""Fitted models: churn, lifetime, dues, segments and satisfaction."""
