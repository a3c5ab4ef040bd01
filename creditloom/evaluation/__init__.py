"""Model evaluation. Inputs have ``fpd``, ``probability`` and ``prediction`` columns."""
