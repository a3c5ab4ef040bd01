"""Definition, summaries and storage of the first-payment default (FPD) label."""
