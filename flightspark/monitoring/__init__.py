"""Rates, dashboard panels and alerts over metric time series."""
