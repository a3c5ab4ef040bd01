"""Credit features, one module per domain, and the feature tables that combine them.

By default, features use the full extract, including events after a loan was disbursed. Functions
named ``*at_disbursal`` are point-in-time: they use only data known before disbursal.
"""
