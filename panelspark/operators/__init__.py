"""Reusable DataFrame -> DataFrame operators.

Operators take column names as arguments and never collect data to the
driver; each one is a declarative plan that Catalyst can prune and push down.
"""
